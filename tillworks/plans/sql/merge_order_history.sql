WITH winners AS (
    SELECT 'orders' AS dataset, order_id AS id, batch_no,
           to_json((user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item)) AS content
    FROM order_winners
    UNION ALL
    SELECT 'order_items', id, batch_no,
           to_json((order_id, user_id, product_id, status, created_at, returned_at, shipped_at, delivered_at, sale_price))
    FROM item_winners),
merged AS (
    SELECT dataset, batch_no, count(*) AS winners, count(*) FILTER (stored IS NULL) AS inserted,
           count(*) FILTER (stored != content) AS updated, count(*) FILTER (stored = content) AS unchanged
    FROM (SELECT *, lag(content) OVER (PARTITION BY dataset, id ORDER BY batch_no) AS stored FROM winners) GROUP BY ALL),
offered AS (
    SELECT 'orders' AS dataset, batch_no, count(*) AS received, count(order_id) AS keyed FROM shop_orders GROUP BY batch_no
    UNION ALL
    SELECT 'order_items', batch_no, count(*), count(id) FROM order_items GROUP BY batch_no)
SELECT dataset, batch_no, received, received - keyed AS rejected, keyed - coalesce(m.winners, 0) AS superseded,
       coalesce(m.inserted, 0) AS inserted, coalesce(m.updated, 0) AS updated, coalesce(m.unchanged, 0) AS unchanged,
       (sum(coalesce(m.inserted, 0)) OVER (PARTITION BY dataset ORDER BY batch_no))::BIGINT AS table_rows
FROM offered LEFT JOIN merged m USING (dataset, batch_no)
