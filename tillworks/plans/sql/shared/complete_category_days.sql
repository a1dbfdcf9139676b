SELECT category, order_date, revenue AS daily_revenue,
       (((revenue * 200)::BIGINT + sign(revenue) * n) // nullif(2 * n, 0) * 0.01)::DECIMAL(18,2) AS avg_order_value,
       ((20000 * returned + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(18,2) AS avg_return_rate
FROM (SELECT category, day::VARCHAR AS order_date, sum(sale_price)::DECIMAL(18,2) AS revenue,
             count(DISTINCT order_id) AS n, count(*) FILTER (status = 'returned') AS returned
      FROM sold_items GROUP BY category, day)
WHERE category IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL AND n > 0
