-- A run sees the passing files since the last open run and the failed ones since the previous run.
WITH RECURSIVE kinds AS MATERIALIZED (SELECT DISTINCT batch_no, dataset, passed FROM checked_files),
gate(n, batch_no, is_open, last_open) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, NULL::BIGINT
    UNION ALL
    SELECT n, batch_no, opens, CASE WHEN opens THEN batch_no ELSE last_open END FROM (
        SELECT r.n, r.batch_no, g.last_open,
               count(*) FILTER (f.passed AND f.dataset = 'orders') > 0
               AND count(*) FILTER (f.passed AND f.dataset = 'order_items') > 0
               AND (count(*) FILTER (f.passed AND f.dataset = 'products') > 0
                    OR g.last_open IS NOT NULL AND count(*) FILTER (f.dataset = 'products') = 0) AS opens
        FROM gate g JOIN numbered_runs r ON r.n = g.n + 1
        LEFT JOIN kinds f ON f.batch_no <= r.batch_no
             AND coalesce(f.batch_no > CASE WHEN f.passed THEN g.last_open ELSE g.batch_no END, true)
        GROUP BY r.n, r.batch_no, g.last_open))
SELECT r.batch_no, r.event_id, g.is_open FROM gate g JOIN numbered_runs r USING (n)
