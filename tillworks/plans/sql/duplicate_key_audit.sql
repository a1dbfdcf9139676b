WITH delivered AS (
    SELECT 'orders' AS dataset, order_id AS record_id, batch_no,
           to_json((user_id, status, created_at, returned_at, shipped_at, delivered_at, num_of_item)) AS content
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', id, batch_no,
           to_json((order_id, user_id, product_id, status, created_at, returned_at, shipped_at, delivered_at, sale_price))
    FROM order_items
    UNION ALL
    SELECT 'products', id, batch_no, to_json((category, name, department, brand, retail_price, cost)) FROM products)
SELECT dataset, record_id, count(*) AS row_count, count(DISTINCT content) AS versions, count(DISTINCT batch_no) AS batches,
       CASE WHEN versions = 1 THEN 'repeat' WHEN max(rivals) > 1 THEN 'conflict' ELSE 'update' END AS kind
FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY dataset, record_id, batch_no) AS rivals FROM delivered)
WHERE record_id IS NOT NULL GROUP BY dataset, record_id HAVING row_count > 1
