SELECT * EXCLUDE (total),
       CASE WHEN running_revenue - revenue < 0.80 * total THEN 'A'
            WHEN running_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT *, row_number() OVER ranking AS position, (sum(revenue) OVER ranking)::DECIMAL(18,2) AS running_revenue,
             sum(revenue) OVER () AS total
      FROM (SELECT product_id, sum(sale_price)::DECIMAL(18,2) AS revenue FROM current_items
            WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue > 0)
      WINDOW ranking AS (ORDER BY revenue DESC, product_id))
