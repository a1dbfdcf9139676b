SELECT * FROM (VALUES
    (1, 'products', ['id', 'category', 'name', 'department', 'brand', 'retail_price', 'cost'], ['id', 'cost']),
    (2, 'orders',
     ['order_id', 'user_id', 'status', 'created_at', 'returned_at', 'shipped_at', 'delivered_at', 'num_of_item'],
     ['order_id', 'user_id']),
    (3, 'order_items',
     ['id', 'order_id', 'user_id', 'status', 'created_at', 'returned_at', 'shipped_at', 'delivered_at', 'sale_price'],
     ['id', 'order_id', 'user_id'])
) AS rules(position, dataset, required, not_null)
