SELECT i.product_id, i.id, i.sale_price, p.category, p.listings
FROM order_items i
LEFT JOIN (SELECT id, category, count(*) AS listings FROM products GROUP BY ALL) p ON p.id = i.product_id
