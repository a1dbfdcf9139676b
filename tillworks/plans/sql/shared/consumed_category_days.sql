WITH stage AS (
    SELECT * FROM typed_product_winners WHERE batch_no <= (SELECT max(batch_no) FROM run_gates WHERE is_open)
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id))
SELECT category, day::VARCHAR AS order_date, revenue AS daily_revenue,
       (((revenue * 200)::BIGINT + sign(revenue) * n) // nullif(2 * n, 0) * 0.01)::DECIMAL(18,2) AS avg_order_value,
       ((20000 * returned + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(18,2) AS avg_return_rate
FROM (SELECT p.category, i.day, sum(sale_price)::DECIMAL(18,2) AS revenue,
             count(DISTINCT order_id) AS n, count(*) FILTER (status = 'returned') AS returned
      FROM current_consumed_items i JOIN stage p ON p.id = i.product_id GROUP BY ALL)
WHERE category IS NOT NULL AND day IS NOT NULL AND revenue IS NOT NULL
