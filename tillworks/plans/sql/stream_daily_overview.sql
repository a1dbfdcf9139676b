SELECT * FROM (FROM complete_order_days WHERE total_items_sold IS NOT NULL AND total_revenue IS NOT NULL)
FULL JOIN (SELECT order_date, count(*) AS categories, sum(daily_revenue)::DECIMAL(18,2) AS category_revenue
           FROM complete_category_days GROUP BY ALL) USING (order_date)
