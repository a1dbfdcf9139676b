SELECT product_id,
       CASE WHEN product_id IS NULL THEN 'no_product_id' WHEN has_product THEN 'null_category'
            ELSE 'unknown_product' END AS reason,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(sale_price)::DECIMAL(18,2) AS revenue,
       min(day) AS first_sold, max(day) AS last_sold
FROM sold_items WHERE category IS NULL GROUP BY ALL
