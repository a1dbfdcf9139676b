SELECT * FROM (
    SELECT 'order_level' AS kpi_type, batch_no, NULL::VARCHAR AS category, day AS order_date,
           CASE WHEN day IS NULL THEN 'null_date'
                WHEN total_items_sold IS NULL OR return_rate IS NULL OR total_revenue IS NULL THEN 'null_measure'
           END AS reason,
           total_orders AS order_count, total_revenue AS revenue
    FROM order_kpis_per_run
    UNION ALL
    SELECT 'category_level', batch_no, category, day,
           CASE WHEN day IS NULL THEN 'null_date' WHEN category IS NULL THEN 'null_category'
                WHEN daily_revenue IS NULL OR n = 0 THEN 'null_measure' END,
           n, daily_revenue
    FROM category_kpis_per_run)
WHERE reason IS NOT NULL
