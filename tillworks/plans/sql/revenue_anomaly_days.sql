WITH daily AS (
    SELECT category, day, coalesce(sum(sale_price), 0) AS amount FROM sold_items
    WHERE day IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT a.category, a.day + 7 AS order_date, coalesce(t.amount, 0)::DECIMAL(18,2) AS revenue,
           list_sort([a.amount, b.amount, c.amount, d.amount]) AS earlier
    FROM daily a
    JOIN daily b ON b.category = a.category AND b.day = a.day - 7
    JOIN daily c ON c.category = a.category AND c.day = a.day - 14
    JOIN daily d ON d.category = a.category AND d.day = a.day - 21
    LEFT JOIN daily t ON t.category = a.category AND t.day = a.day + 7
    WHERE a.day + 7 <= (SELECT max(day) FROM daily))
SELECT category, order_date, revenue, round((earlier[2] + earlier[3]) * 0.5, 2)::DECIMAL(18,2) AS baseline,
       CASE WHEN revenue > 2 * baseline THEN 'spike' WHEN 2 * revenue < baseline THEN 'drop' END AS direction
FROM judged WHERE earlier[1] > 0 AND direction IS NOT NULL
