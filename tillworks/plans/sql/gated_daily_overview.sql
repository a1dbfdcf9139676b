SELECT * FROM consumed_order_days
FULL JOIN (SELECT order_date, count(*) AS categories, sum(daily_revenue)::DECIMAL(18,2) AS category_revenue
           FROM consumed_category_days GROUP BY ALL) USING (order_date)
