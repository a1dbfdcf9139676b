SELECT * FROM consumed_order_days
