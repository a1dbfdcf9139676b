SELECT order_date, return_rate FROM one_batch_order_kpis
