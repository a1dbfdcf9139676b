SELECT category, day::VARCHAR AS order_date, revenue AS daily_revenue,
       (((revenue * 200)::BIGINT + sign(revenue) * n) // nullif(2 * n, 0) * 0.01)::DECIMAL(18,2) AS avg_order_value,
       ((20000 * returned + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(18,2) AS avg_return_rate,
       run AS batch_no
FROM (SELECT i.run, p.category, i.day, sum(sale_price)::DECIMAL(18,2) AS revenue,
             count(DISTINCT order_id) AS n, count(*) FILTER (status = 'returned') AS returned
      FROM consumed_items i ASOF JOIN typed_product_winners p ON p.id = i.product_id AND i.run >= p.batch_no
      GROUP BY ALL)
WHERE category IS NOT NULL AND day IS NOT NULL AND revenue IS NOT NULL
QUALIFY run = max(run) OVER (PARTITION BY category, day)
