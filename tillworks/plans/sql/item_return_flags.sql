SELECT id, status, CASE WHEN status = 'returned' THEN 1 ELSE 0 END AS is_returned FROM order_items
