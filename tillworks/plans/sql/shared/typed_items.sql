SELECT uri, batch_no, row_no,
       max(text) FILTER (column_name = 'id') AS id,
       max(text) FILTER (column_name = 'order_id') AS order_id,
       max(text) FILTER (column_name = 'user_id') AS user_id,
       max(text) FILTER (column_name = 'product_id') AS product_id,
       max(text) FILTER (column_name = 'status') AS status,
       max(as_time) FILTER (column_name = 'created_at') AS created_at,
       max(as_time) FILTER (column_name = 'returned_at') AS returned_at,
       max(as_time) FILTER (column_name = 'shipped_at') AS shipped_at,
       max(as_time) FILTER (column_name = 'delivered_at') AS delivered_at,
       max(as_money) FILTER (column_name = 'sale_price') AS sale_price,
       count(text) FILTER (column_name IN ('created_at', 'returned_at', 'shipped_at', 'delivered_at') AND as_time IS NULL
                           OR column_name = 'sale_price' AND as_money IS NULL)::INTEGER AS bad_values
FROM valid_cells WHERE dataset = 'order_items' GROUP BY uri, batch_no, row_no
