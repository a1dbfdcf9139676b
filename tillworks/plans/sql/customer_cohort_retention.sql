WITH placed AS (
    SELECT order_id, user_id, date_trunc('week', day)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM current_orders WHERE user_id IS NOT NULL AND day IS NOT NULL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT o.user_id) AS active_customers,
       count(DISTINCT order_id) AS order_count, coalesce(sum(i.sale_price), 0)::DECIMAL(18,2) AS revenue, cohort_size,
       ((20000 * active_customers + cohort_size) // nullif(2 * cohort_size, 0)
        * 0.01)::DECIMAL(18,2) AS retention_pct
FROM placed o LEFT JOIN current_items i USING (order_id)
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
