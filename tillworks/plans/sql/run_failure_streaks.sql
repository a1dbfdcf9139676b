WITH numbered AS (
    SELECT *, count(*) FILTER (alert_type IS NULL) OVER timeline AS good_so_far, lead(triggered_at) OVER timeline AS next_at
    FROM logged_reports WINDOW timeline AS (PARTITION BY storefront ORDER BY triggered_at, execution_id))
SELECT first(execution_id ORDER BY triggered_at, execution_id) AS first_execution_id, storefront,
       min(triggered_at) AS started_at, max(triggered_at) AS last_failed_at, count(*) AS failed_runs,
       last(next_at ORDER BY triggered_at, execution_id) AS recovered_at
FROM numbered WHERE alert_type IS NOT NULL GROUP BY storefront, good_so_far
