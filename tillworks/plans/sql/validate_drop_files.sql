SELECT uri, batch_no, dataset, CASE WHEN passed THEN 'passed' ELSE 'failed' END AS status, unreadable,
       CASE WHEN NOT unreadable THEN data_rows END AS row_count,
       CASE WHEN unreadable THEN [] ELSE missing_cols END AS missing_cols,
       CASE WHEN unreadable THEN [] ELSE null_keys END AS null_violations
FROM checked_files
