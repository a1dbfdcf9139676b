SELECT p.category, date_trunc('month', i.day)::DATE AS month, count(*) AS item_count,
       sum(i.sale_price)::DECIMAL(18,2) AS revenue, sum(i.sale_price - p.cost)::DECIMAL(18,2) AS margin,
       count(*) FILTER (p.category IS DISTINCT FROM i.category) AS recategorised_items
FROM sold_items i ASOF LEFT JOIN product_winners p ON p.id = i.product_id AND i.first_batch_no >= p.batch_no
GROUP BY ALL
