SELECT i.order_id, o.day AS order_date, o.user_id, o.returned, o.num_of_item, i.item_rows, i.revenue
FROM (SELECT order_id, count(*) AS item_rows, sum(sale_price)::DECIMAL(18,2) AS revenue FROM order_items GROUP BY ALL) i
LEFT JOIN (SELECT DISTINCT * EXCLUDE (batch_no), status IS NOT DISTINCT FROM 'returned' AS returned
           FROM order_rows_dated) o ON o.order_id = i.order_id
