SELECT order_id, strftime(day, '%Y-%m-%d') AS order_date FROM order_rows_dated
