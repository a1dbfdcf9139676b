SELECT *, bool_and(source != 'missing') OVER (PARTITION BY batch_no) AS all_present FROM (
    SELECT r.batch_no, d.dataset, count(*) FILTER (f.batch_no = r.batch_no) AS file_count,
           max(f.batch_no) AS last_batch_no,
           CASE WHEN file_count > 0 THEN 'files'
                WHEN d.dataset = 'products' AND last_batch_no IS NOT NULL THEN 'table' ELSE 'missing' END AS source
    FROM scheduled_runs r JOIN dataset_rules d ON true
    LEFT JOIN data_files f ON f.dataset = d.dataset AND f.batch_no <= r.batch_no
    GROUP BY r.batch_no, d.dataset)
