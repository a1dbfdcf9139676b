WITH counted AS (FROM first_items WHERE created_at IS NOT NULL),
horizons AS (
    SELECT batch_no, (SELECT (max(e.created_at) AT TIME ZONE 'UTC') - INTERVAL 7 DAY FROM counted e
                      WHERE e.batch_no < b.batch_no) AS horizon
    FROM (SELECT DISTINCT batch_no FROM counted) b)
SELECT day AS item_date, count(*) FILTER (NOT late) AS on_time_items,
       coalesce(sum(sale_price) FILTER (NOT late), 0)::DECIMAL(18,2) AS on_time_revenue,
       count(*) FILTER (late) AS late_items, coalesce(sum(sale_price) FILTER (late), 0)::DECIMAL(18,2) AS late_revenue
FROM (SELECT *, coalesce((day + 1)::TIMESTAMP <= horizon, false) AS late FROM counted JOIN horizons USING (batch_no))
GROUP BY day
