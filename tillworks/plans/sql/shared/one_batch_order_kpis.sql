SELECT o.day AS order_date,
       count(DISTINCT i.order_id) AS total_orders,
       sum(o.num_of_item)::BIGINT AS total_items_sold,
       ((20000 * count(*) FILTER (o.status = 'returned') + total_orders) // nullif(2 * total_orders, 0)
        * 0.01)::DECIMAL(18,2) AS return_rate,
       count(DISTINCT o.user_id) AS unique_customers,
       sum(i.sale_price)::DECIMAL(18,2) AS total_revenue
FROM order_items i LEFT JOIN (SELECT DISTINCT * EXCLUDE (batch_no) FROM order_rows_dated) o ON o.order_id = i.order_id
GROUP BY o.day
