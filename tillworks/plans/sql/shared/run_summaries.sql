SELECT *, bool_and(validation_success) OVER (PARTITION BY batch_no) AS validated_status FROM (
    SELECT r.batch_no, d.dataset, r.event_id, d.position,
           CASE WHEN count(f.uri) > 0 THEN replace(d.dataset, 'order_items', 'orders_items')
                WHEN d.dataset = 'products' THEN 'table' ELSE 'files' END AS file_type,
           count(f.uri) AS total_files,
           count(*) FILTER (f.passed) AS number_validated,
           coalesce(list(f.object_key ORDER BY f.object_key) FILTER (NOT f.passed), []) AS files_failed_to_validate,
           number_validated > 0 OR total_files = 0 AND d.dataset = 'products' AND coalesce(r.batch_no > (
               SELECT min(batch_no) FROM checked_files WHERE passed AND dataset = 'products'), false) AS validation_success
    FROM numbered_runs r JOIN dataset_rules d ON true
    LEFT JOIN checked_files f ON f.batch_no = r.batch_no AND f.dataset = d.dataset
    GROUP BY r.batch_no, d.dataset, r.event_id, d.position)
