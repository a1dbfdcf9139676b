SELECT batch_no,
       CASE WHEN NOT validation_success THEN 'missing' WHEN total_files > 0 THEN 'files' ELSE 'table' END AS source,
       CASE WHEN validation_success THEN (
           SELECT max(f.batch_no) FROM checked_files f
           WHERE f.passed AND f.dataset = 'products' AND f.batch_no <= s.batch_no) END AS last_batch_no
FROM run_summaries s WHERE dataset = 'products'
