SELECT id, created_at, day AS order_date FROM item_rows_dated
