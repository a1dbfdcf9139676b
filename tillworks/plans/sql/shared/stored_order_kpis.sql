SELECT day::VARCHAR AS order_date, total_orders, total_items_sold, return_rate, unique_customers, total_revenue, batch_no
FROM order_kpis_per_run WHERE day IS NOT NULL AND total_items_sold IS NOT NULL AND total_revenue IS NOT NULL
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY day)
