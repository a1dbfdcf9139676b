WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_products)
SELECT x.product_id AS a, y.product_id AS b, x.baskets AS orders_a, y.baskets AS orders_b, count(*) AS together
FROM counted x JOIN counted y ON x.order_id = y.order_id AND x.product_id != y.product_id GROUP BY ALL
