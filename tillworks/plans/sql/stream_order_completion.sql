WITH moments AS (
    SELECT *, min(batch_no) OVER (PARTITION BY order_id) AS first_batch_no
    FROM (SELECT order_id, batch_no FROM shop_orders UNION SELECT order_id, batch_no FROM order_items)),
judged AS (
    SELECT m.order_id, m.first_batch_no, m.batch_no AS completed_batch_no, o.num_of_item AS stated_items,
           (SELECT count(DISTINCT id) FROM order_items i
            WHERE i.order_id = m.order_id AND i.batch_no <= m.batch_no) AS received_items
    FROM moments m ASOF JOIN order_winners o ON o.order_id = m.order_id AND m.batch_no >= o.batch_no)
SELECT * FROM judged WHERE stated_items >= 1 AND received_items >= stated_items
QUALIFY completed_batch_no = min(completed_batch_no) OVER (PARTITION BY order_id)
