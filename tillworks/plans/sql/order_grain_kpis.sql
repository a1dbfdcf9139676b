SELECT *, (((total_revenue * 200)::BIGINT + sign(total_revenue) * total_orders) // nullif(2 * total_orders, 0)
           * 0.01)::DECIMAL(18,2) AS avg_order_value
FROM (SELECT day AS order_date, count(*) AS total_orders, sum(num_of_item)::BIGINT AS total_items_sold,
             ((20000 * count(*) FILTER (status = 'returned') + total_orders) // nullif(2 * total_orders, 0)
              * 0.01)::DECIMAL(18,2) AS return_rate,
             count(DISTINCT user_id) AS unique_customers, sum(revenue)::DECIMAL(18,2) AS total_revenue
      FROM current_orders JOIN (SELECT order_id, sum(sale_price) AS revenue FROM current_items GROUP BY ALL) USING (order_id)
      GROUP BY day)
