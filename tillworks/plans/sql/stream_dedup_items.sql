SELECT * EXCLUDE (batch_no), min(batch_no) AS batch_no FROM order_items GROUP BY ALL
