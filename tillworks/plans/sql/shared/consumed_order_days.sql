WITH latest AS (
    SELECT * FROM consumed_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_no DESC, user_id DESC, status DESC NULLS LAST, created_at DESC NULLS LAST,
                 returned_at DESC NULLS LAST, shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
                 num_of_item DESC NULLS LAST) = 1)
SELECT o.day::VARCHAR AS order_date,
       count(DISTINCT order_id) AS total_orders,
       sum(o.num_of_item)::BIGINT AS total_items_sold,
       ((20000 * count(*) FILTER (o.status = 'returned') + total_orders) // nullif(2 * total_orders, 0)
        * 0.01)::DECIMAL(18,2) AS return_rate,
       count(DISTINCT o.user_id) AS unique_customers,
       sum(i.sale_price)::DECIMAL(18,2) AS total_revenue
FROM current_consumed_items i JOIN latest o USING (order_id) WHERE o.day IS NOT NULL
GROUP BY o.day HAVING total_items_sold IS NOT NULL AND total_revenue IS NOT NULL
