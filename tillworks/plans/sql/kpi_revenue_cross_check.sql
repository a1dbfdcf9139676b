WITH dated AS (
    SELECT o.day AS order_day, CASE WHEN i.category IS NOT NULL THEN i.day END AS category_day, sum(i.sale_price) AS amount
    FROM sold_items i LEFT JOIN current_orders o USING (order_id) GROUP BY ALL)
SELECT d AS kpi_date,
       coalesce(sum(amount) FILTER (order_day = d), 0)::DECIMAL(18,2) AS order_revenue,
       coalesce(sum(amount) FILTER (category_day = d), 0)::DECIMAL(18,2) AS category_revenue,
       coalesce(sum(amount) FILTER (order_day = d AND category_day IS NULL), 0)::DECIMAL(18,2) AS uncategorised,
       coalesce(sum(amount) FILTER (order_day = d AND category_day != d), 0)::DECIMAL(18,2) AS moved_out,
       coalesce(sum(amount) FILTER (category_day = d AND order_day IS NULL), 0)::DECIMAL(18,2) AS orphaned,
       coalesce(sum(amount) FILTER (category_day = d AND order_day != d), 0)::DECIMAL(18,2) AS moved_in
FROM (SELECT *, unnest(list_distinct([order_day, category_day])) AS d FROM dated) GROUP BY d
