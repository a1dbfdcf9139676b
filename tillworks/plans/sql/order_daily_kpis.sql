SELECT * FROM one_batch_order_kpis
