SELECT w.day AS order_date, w.window_days, count(DISTINCT i.day) AS active_days,
       count(DISTINCT i.order_id) AS total_orders, count(DISTINCT i.user_id) AS unique_customers,
       sum(i.sale_price)::DECIMAL(18,2) AS total_revenue
FROM (SELECT DISTINCT day, unnest([7, 28]) AS window_days FROM ordered_items) w
JOIN ordered_items i ON i.day <= w.day AND i.day > w.day - w.window_days
GROUP BY ALL
