WITH latest AS (SELECT max(batch_no) FROM shop_orders)
SELECT * FROM shop_orders WHERE batch_no = (FROM latest)
UNION ALL
SELECT * EXCLUDE (batch_no), min(batch_no) FROM (FROM shop_orders WHERE batch_no < (FROM latest))
ANTI JOIN (SELECT order_id FROM order_items WHERE batch_no < (FROM latest)) USING (order_id) GROUP BY ALL
