SELECT a AS product_a, b AS product_b, together AS pair_orders, orders_a, orders_b,
       together::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket_products) / (orders_a::DOUBLE * orders_b) AS lift
FROM product_pairs WHERE a < b AND together >= 3
