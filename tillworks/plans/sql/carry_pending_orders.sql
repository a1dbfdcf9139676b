SELECT o.* EXCLUDE (batch_no), min(o.batch_no) AS pending_since FROM shop_orders o
WHERE NOT EXISTS (FROM order_items i WHERE i.order_id = o.order_id AND i.batch_no >= o.batch_no)
GROUP BY ALL
