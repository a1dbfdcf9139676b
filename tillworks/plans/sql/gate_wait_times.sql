WITH sightings AS (
    SELECT f.uri, f.batch_no, f.dataset, f.passed, g.batch_no AS run, g.is_open,
           (r.triggered_at AT TIME ZONE 'UTC')::DATE AS day
    FROM run_gates g JOIN scheduled_runs r USING (batch_no)
    JOIN file_moves f ON f.batch_no <= g.batch_no AND coalesce(f.moved_by >= g.batch_no, true)),
blocks AS (
    SELECT run, count(*) FILTER (passed AND dataset = 'orders') = 0 AS by_orders,
           count(*) FILTER (passed AND dataset = 'order_items') = 0 AS by_items,
           count(*) FILTER (passed AND dataset = 'products') = 0
           AND (count(*) FILTER (dataset = 'products') > 0
                OR coalesce(run <= (SELECT min(batch_no) FROM run_gates WHERE is_open), true)) AS by_products
    FROM sightings GROUP BY run)
SELECT uri, batch_no, f.dataset, f.moved_by AS consumed_by, count(*) FILTER (NOT is_open) AS runs_waited,
       coalesce(arg_max(day, run) - arg_min(day, run), 0)::INTEGER AS days_waited,
       coalesce(list(run ORDER BY run) FILTER (by_orders), []) AS blocked_by_orders,
       coalesce(list(run ORDER BY run) FILTER (by_items), []) AS blocked_by_order_items,
       coalesce(list(run ORDER BY run) FILTER (by_products), []) AS blocked_by_products
FROM file_moves f LEFT JOIN sightings USING (uri, batch_no) LEFT JOIN blocks USING (run)
WHERE f.passed GROUP BY uri, batch_no, f.dataset, f.moved_by
