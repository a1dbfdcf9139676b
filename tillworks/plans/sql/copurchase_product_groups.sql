WITH RECURSIVE strong AS MATERIALIZED (
    SELECT a, b FROM product_pairs WHERE together >= 3 AND together * 20 >= greatest(orders_a, orders_b)),
reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM basket_products
    UNION
    SELECT s.b, r.origin FROM reached r JOIN strong s ON s.a = r.product_id WHERE r.origin < s.b)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM strong WHERE a = product_id) AS links
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
