SELECT order_date, total_orders, unique_customers FROM one_batch_order_kpis
