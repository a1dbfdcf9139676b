SELECT DISTINCT text, as_money AS sale_price FROM csv_cells
WHERE dataset = 'order_items' AND column_name = 'sale_price' AND text IS NOT NULL
