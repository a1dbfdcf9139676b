SELECT * REPLACE (order_date::VARCHAR AS order_date),
       CASE WHEN order_date IS NULL THEN 'null_date'
            WHEN total_items_sold IS NULL OR return_rate IS NULL OR total_revenue IS NULL THEN 'null_measure' END AS reason
FROM one_batch_order_kpis
