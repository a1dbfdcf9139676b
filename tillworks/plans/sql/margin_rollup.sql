SELECT (3 - bit_count(grouping(department, category, brand)))::INTEGER AS depth, department, category, brand,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (status = 'returned') AS returned_items,
       sum(sale_price)::DECIMAL(18,2) AS revenue, sum(sale_price - cost)::DECIMAL(18,2) AS margin
FROM sold_items GROUP BY ROLLUP (department, category, brand) HAVING count(*) > 0
