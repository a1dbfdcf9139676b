WITH used AS (
    SELECT DISTINCT o.* EXCLUDE (batch_no, run),
           (SELECT min(i.run) FROM consumed_items i WHERE i.order_id = o.order_id AND i.run >= o.run) AS run
    FROM consumed_orders o)
SELECT o.day::VARCHAR AS order_date,
       count(DISTINCT order_id) AS total_orders,
       sum(o.num_of_item)::BIGINT AS total_items_sold,
       ((20000 * count(*) FILTER (o.status = 'returned') + total_orders) // nullif(2 * total_orders, 0)
        * 0.01)::DECIMAL(18,2) AS return_rate,
       count(DISTINCT o.user_id) AS unique_customers,
       sum(i.sale_price)::DECIMAL(18,2) AS total_revenue,
       run AS batch_no
FROM consumed_items i JOIN used o USING (order_id, run) WHERE o.day IS NOT NULL
GROUP BY run, o.day HAVING total_items_sold IS NOT NULL AND total_revenue IS NOT NULL
QUALIFY run = max(run) OVER (PARTITION BY o.day)
