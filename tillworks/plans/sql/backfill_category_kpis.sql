SELECT * EXCLUDE (batch_no), false AS backfilled FROM stored_category_kpis
WHERE order_date NOT BETWEEN '2023-12-01' AND '2024-01-31'
UNION ALL
SELECT *, true FROM complete_category_days WHERE order_date BETWEEN '2023-12-01' AND '2024-01-31'
