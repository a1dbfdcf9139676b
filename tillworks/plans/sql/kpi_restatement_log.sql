WITH runs AS (
    SELECT batch_no, lead(batch_no) OVER (ORDER BY batch_no) AS next_no
    FROM (SELECT batch_no FROM shop_orders UNION SELECT batch_no FROM order_items)),
orders_then AS (
    SELECT r.batch_no, o.order_id, o.day FROM runs r JOIN order_winners o ON o.batch_no <= r.batch_no
    QUALIFY o.batch_no = max(o.batch_no) OVER (PARTITION BY r.batch_no, o.order_id)),
items_then AS (
    SELECT r.batch_no, i.order_id, i.sale_price FROM runs r JOIN item_winners i ON i.batch_no <= r.batch_no
    QUALIFY i.batch_no = max(i.batch_no) OVER (PARTITION BY r.batch_no, i.id)),
snapshots AS (
    SELECT batch_no, day, count(DISTINCT order_id) AS n, sum(sale_price)::DECIMAL(18,2) AS revenue
    FROM items_then JOIN orders_then USING (batch_no, order_id) WHERE day IS NOT NULL GROUP BY ALL),
previous AS (
    SELECT next_no AS batch_no, day, n, revenue FROM snapshots JOIN runs USING (batch_no) WHERE next_no IS NOT NULL)
SELECT batch_no, day AS order_date,
       CASE WHEN p.n IS NULL THEN 'insert' WHEN s.n IS NULL THEN 'delete' ELSE 'update' END AS change,
       p.n AS old_orders, s.n AS new_orders, p.revenue AS old_revenue, s.revenue AS new_revenue
FROM snapshots s FULL JOIN previous p USING (batch_no, day)
WHERE p.n IS DISTINCT FROM s.n OR p.revenue IS DISTINCT FROM s.revenue
