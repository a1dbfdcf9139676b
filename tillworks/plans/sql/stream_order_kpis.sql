SELECT * FROM complete_order_days WHERE total_items_sold IS NOT NULL AND total_revenue IS NOT NULL
