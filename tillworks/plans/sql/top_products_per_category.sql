SELECT category, month,
       (row_number() OVER (PARTITION BY category, month ORDER BY revenue DESC, product_id))::INTEGER AS position,
       product_id, name, revenue, item_count, returned_items
FROM (SELECT category, date_trunc('month', day)::DATE AS month, product_id, name, sum(sale_price)::DECIMAL(18,2) AS revenue,
             count(*) AS item_count, count(*) FILTER (status = 'returned') AS returned_items
      FROM sold_items WHERE day IS NOT NULL AND sale_price IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
