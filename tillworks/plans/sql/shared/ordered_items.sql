-- Current items whose current order exists and is dated, with that order's columns.
SELECT o.day, o.order_id, o.user_id, o.status, o.num_of_item, i.sale_price
FROM current_items i JOIN current_orders o USING (order_id) WHERE o.day IS NOT NULL
