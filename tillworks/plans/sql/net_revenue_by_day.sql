WITH sales AS (FROM current_items WHERE day IS NOT NULL AND sale_price IS NOT NULL),
bookings AS (
    SELECT day AS book_date, true AS is_sale, sale_price FROM sales
    UNION ALL
    SELECT CASE WHEN returned_at >= created_at THEN (returned_at AT TIME ZONE 'UTC')::DATE ELSE day END, false, sale_price
    FROM sales WHERE status = 'returned')
SELECT *, (gross_revenue - refunds)::DECIMAL(18,2) AS net_revenue,
       (sum(gross_revenue - refunds) OVER (ORDER BY book_date))::DECIMAL(18,2) AS net_to_date
FROM (SELECT book_date, count(*) FILTER (is_sale) AS sold_items,
             coalesce(sum(sale_price) FILTER (is_sale), 0)::DECIMAL(18,2) AS gross_revenue,
             count(*) FILTER (NOT is_sale) AS returned_items,
             coalesce(sum(sale_price) FILTER (NOT is_sale), 0)::DECIMAL(18,2) AS refunds
      FROM bookings GROUP BY book_date)
