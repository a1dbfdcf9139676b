SELECT * EXCLUDE (batch_no), min(batch_no) AS batch_no
FROM shop_orders ANTI JOIN (SELECT order_id FROM order_items) USING (order_id) GROUP BY ALL
