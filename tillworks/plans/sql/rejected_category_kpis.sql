SELECT category, order_date,
       CASE WHEN order_date IS NULL THEN 'null_date' WHEN category IS NULL THEN 'null_category'
            WHEN avg_order_value IS NULL THEN 'null_measure' END AS reason,
       n AS order_count, daily_revenue AS revenue
FROM one_batch_category_kpis WHERE reason IS NOT NULL
