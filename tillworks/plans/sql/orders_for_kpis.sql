SELECT order_id, day AS order_date, user_id, status IS NOT DISTINCT FROM 'returned' AS returned, num_of_item
FROM order_rows_dated
