SELECT * EXCLUDE (batch_no), false AS backfilled FROM stored_order_kpis
WHERE order_date NOT BETWEEN '2023-12-01' AND '2024-01-31'
UNION ALL
SELECT *, true FROM complete_order_days
WHERE order_date BETWEEN '2023-12-01' AND '2024-01-31' AND total_items_sold IS NOT NULL AND total_revenue IS NOT NULL
