SELECT order_date::DATE AS order_date, s.total_orders AS stored_orders, f.total_orders AS full_orders,
       s.total_revenue AS stored_revenue, f.total_revenue AS full_revenue,
       (coalesce(f.total_revenue, 0) - coalesce(s.total_revenue, 0))::DECIMAL(18,2) AS revenue_gap,
       CASE WHEN s.total_orders IS NULL THEN 'not_stored' WHEN f.total_orders IS NULL THEN 'stale'
            WHEN s.total_orders = f.total_orders AND s.total_revenue = f.total_revenue THEN 'equal'
            ELSE 'differs' END AS state
FROM stored_order_kpis s FULL JOIN complete_order_days f USING (order_date)
