SELECT * FROM (
    SELECT order_id, o.batch_no IS NOT NULL AS has_order, o.num_of_item AS stated_items, count(i.id) AS item_count,
           count(*) FILTER (i.user_id != o.user_id) AS other_user_items,
           has_order AND item_count > 0 AND (o.status IS NOT DISTINCT FROM 'returned')
               != (count(*) FILTER (i.status = 'returned') > 0) AS return_mismatch
    FROM current_orders o FULL JOIN current_items i USING (order_id) WHERE order_id IS NOT NULL
    GROUP BY order_id, o.batch_no, o.num_of_item, o.status)
WHERE NOT has_order OR item_count = 0 OR stated_items IS DISTINCT FROM item_count
   OR other_user_items > 0 OR return_mismatch
