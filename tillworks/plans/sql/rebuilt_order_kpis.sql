SELECT * FROM stored_order_kpis
