SELECT period_type, period_start,
       count(DISTINCT order_id) AS total_orders,
       sum(num_of_item)::BIGINT AS total_items_sold,
       ((20000 * count(*) FILTER (status = 'returned') + total_orders) // nullif(2 * total_orders, 0)
        * 0.01)::DECIMAL(18,2) AS return_rate,
       count(DISTINCT user_id) AS unique_customers,
       sum(sale_price)::DECIMAL(18,2) AS total_revenue
FROM (SELECT *, unnest(['week', 'month', 'all']) AS period_type,
             unnest([date_trunc('week', day), date_trunc('month', day), NULL])::DATE AS period_start
      FROM ordered_items)
GROUP BY period_type, period_start
