SELECT *,
       (((daily_revenue * 200)::BIGINT + sign(daily_revenue) * n) // nullif(2 * n, 0)
        * 0.01)::DECIMAL(18,2) AS avg_order_value,
       ((20000 * returned + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(18,2) AS avg_return_rate
FROM (SELECT p.category, i.day AS order_date, sum(sale_price)::DECIMAL(18,2) AS daily_revenue,
             count(DISTINCT order_id) AS n, count(*) FILTER (status = 'returned') AS returned
      FROM item_rows_dated i LEFT JOIN products p ON p.id = i.product_id GROUP BY ALL)
