-- A run uses the order rows so far that no item of an earlier run, from the row's own on, has released.
WITH used AS (
    SELECT DISTINCT o.* REPLACE (r.batch_no AS batch_no)
    FROM order_rows_dated o
    JOIN (SELECT DISTINCT order_id, batch_no FROM order_items) r ON r.order_id = o.order_id AND r.batch_no >= o.batch_no
    WHERE NOT EXISTS (
        FROM order_items e WHERE e.order_id = o.order_id AND e.batch_no >= o.batch_no AND e.batch_no < r.batch_no))
SELECT i.batch_no, o.day,
       count(DISTINCT i.order_id) AS total_orders,
       sum(o.num_of_item)::BIGINT AS total_items_sold,
       ((20000 * count(*) FILTER (o.status = 'returned') + total_orders) // nullif(2 * total_orders, 0)
        * 0.01)::DECIMAL(18,2) AS return_rate,
       count(DISTINCT o.user_id) AS unique_customers,
       sum(i.sale_price)::DECIMAL(18,2) AS total_revenue
FROM order_items i LEFT JOIN used o ON o.order_id = i.order_id AND o.batch_no = i.batch_no
GROUP BY i.batch_no, o.day
