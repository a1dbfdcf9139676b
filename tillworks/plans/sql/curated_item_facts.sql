SELECT i.id, i.order_id, i.product_id, i.sale_price, i.day AS item_date,
       (i.status IS NOT DISTINCT FROM 'returned')::INTEGER AS is_returned,
       o.day AS order_date, o.user_id, o.status AS order_status, i.category, i.department, i.brand, i.cost,
       o.order_id IS NOT NULL AS has_order, i.has_product
FROM sold_items i LEFT JOIN current_orders o ON o.order_id = i.order_id
