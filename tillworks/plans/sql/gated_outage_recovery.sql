-- A run sees the passing files since the last success and the failed ones since the validator last worked.
WITH RECURSIVE kinds AS MATERIALIZED (SELECT DISTINCT batch_no, dataset, passed FROM checked_files),
course(n, state, last_success, last_check) AS (
    SELECT 0::BIGINT, '', NULL::BIGINT, NULL::BIGINT
    UNION ALL
    SELECT n, ending, CASE WHEN ending = 'succeeded' THEN batch_no ELSE last_success END,
           CASE WHEN ending = 'validator_error' THEN last_check ELSE batch_no END FROM (
        SELECT r.n, r.batch_no, c.last_success, c.last_check,
               CASE WHEN r.n = 7 THEN 'validator_error'
                    WHEN count(*) FILTER (f.passed AND f.dataset = 'orders') = 0
                         OR count(*) FILTER (f.passed AND f.dataset = 'order_items') = 0
                         OR count(*) FILTER (f.passed AND f.dataset = 'products') = 0
                            AND (c.last_success IS NULL OR count(*) FILTER (f.dataset = 'products') > 0)
                    THEN 'validation_failed'
                    WHEN r.n IN (2, 3, 4) THEN 'transform_error' ELSE 'succeeded' END AS ending
        FROM course c JOIN numbered_runs r ON r.n = c.n + 1
        LEFT JOIN kinds f ON f.batch_no <= r.batch_no
             AND coalesce(f.batch_no > CASE WHEN f.passed THEN c.last_success ELSE c.last_check END, true)
        GROUP BY r.n, r.batch_no, c.last_success, c.last_check)),
runs AS MATERIALIZED (SELECT batch_no, event_id, state FROM course JOIN numbered_runs USING (n)),
moves AS MATERIALIZED (
    SELECT uri, batch_no, dataset, passed,
           (SELECT min(r.batch_no) FROM runs r WHERE r.batch_no >= f.batch_no
                   AND (r.state = 'succeeded' OR NOT f.passed AND r.state != 'validator_error')) AS run
    FROM checked_files f),
items AS (SELECT order_id, sale_price, run FROM typed_items JOIN moves USING (uri, batch_no)),
used AS (
    SELECT DISTINCT o.* EXCLUDE (uri, batch_no, row_no, bad_values),
           (SELECT min(i.run) FROM items i WHERE i.order_id = o.order_id AND i.run >= m.run) AS run
    FROM typed_orders o JOIN moves m USING (uri, batch_no)),
written AS MATERIALIZED (
    SELECT run, (created_at AT TIME ZONE 'UTC')::DATE AS day, sum(sale_price) AS revenue
    FROM items JOIN used USING (order_id, run) WHERE created_at IS NOT NULL
    GROUP BY run, day HAVING revenue IS NOT NULL AND sum(num_of_item) IS NOT NULL),
standing AS (
    SELECT r.batch_no, arg_max(revenue, run) AS revenue FROM runs r JOIN written ON run <= r.batch_no
    GROUP BY r.batch_no, day)
SELECT r.batch_no, r.state,
       'ETL Pipeline Alert: ' || CASE r.state WHEN 'validator_error' THEN 'Validator Task Error'
           WHEN 'validation_failed' THEN 'Validation Failed' WHEN 'transform_error' THEN 'Spark Task Failed' END AS subject,
       CASE r.state
           WHEN 'validator_error' THEN 'Validator ECS task failed unexpectedly at event time ' || r.event_id || '.'
           WHEN 'validation_failed'
           THEN 'Validation failed at event time ' || r.event_id || '. Check schema or data quality.'
           WHEN 'transform_error' THEN 'Spark transformation failed for file: '
               || min(m.uri) FILTER (m.passed AND m.dataset = 'orders') || ' at event time ' || r.event_id || '.'
       END AS message,
       count(*) FILTER (NOT m.passed AND m.run = r.batch_no) AS files_quarantined,
       count(*) FILTER (m.passed AND m.run = r.batch_no) AS files_archived,
       count(m.uri) FILTER (m.run IS DISTINCT FROM r.batch_no) AS files_waiting,
       (SELECT coalesce(sum(revenue), 0)::DECIMAL(18,2) FROM standing s WHERE s.batch_no = r.batch_no) AS stored_revenue
FROM runs r LEFT JOIN moves m ON m.batch_no <= r.batch_no AND coalesce(m.run >= r.batch_no, true)
GROUP BY r.batch_no, r.state, r.event_id
