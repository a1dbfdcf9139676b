SELECT category, day::VARCHAR AS order_date, daily_revenue, avg_order_value, avg_return_rate, batch_no
FROM category_kpis_per_run WHERE day IS NOT NULL AND category IS NOT NULL AND avg_order_value IS NOT NULL
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY category, day)
