SELECT order_date, total_items_sold, total_revenue FROM one_batch_order_kpis
