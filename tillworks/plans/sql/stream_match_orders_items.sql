SELECT i.id, order_id, i.sale_price, o.user_id, o.day AS order_date, greatest(i.batch_no, o.batch_no) AS matched_batch_no,
       CASE WHEN i.batch_no < o.batch_no THEN 'item' WHEN o.batch_no < i.batch_no THEN 'order' ELSE 'none' END AS waited
FROM first_items i JOIN first_orders o USING (order_id)
