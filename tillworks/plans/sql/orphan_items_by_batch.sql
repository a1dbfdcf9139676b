WITH open_for AS (
    SELECT DISTINCT r.order_id, r.batch_no
    FROM (SELECT DISTINCT order_id, batch_no FROM order_items) r
    JOIN shop_orders o ON o.order_id = r.order_id AND o.batch_no <= r.batch_no
    WHERE NOT EXISTS (
        FROM order_items e WHERE e.order_id = o.order_id AND e.batch_no >= o.batch_no AND e.batch_no < r.batch_no))
SELECT i.batch_no,
       CASE WHEN i.order_id IS NULL THEN 'no_order_id' WHEN o.since IS NULL THEN 'order_missing'
            WHEN o.since > i.batch_no THEN 'before_order' WHEN m.order_id IS NOT NULL THEN 'matched'
            ELSE 'after_release' END AS match_state,
       count(*) AS item_rows, count(DISTINCT i.order_id) AS order_count, sum(i.sale_price)::DECIMAL(18,2) AS revenue
FROM order_items i
LEFT JOIN (SELECT order_id, min(batch_no) AS since FROM shop_orders GROUP BY ALL) o ON o.order_id = i.order_id
LEFT JOIN open_for m ON m.order_id = i.order_id AND m.batch_no = i.batch_no
GROUP BY ALL
