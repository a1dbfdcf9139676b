-- Current items with their current product, if it exists.
SELECT i.*, p.id IS NOT NULL AS has_product, p.category, p.name, p.department, p.brand, p.cost
FROM current_items i LEFT JOIN current_products p ON p.id = i.product_id
