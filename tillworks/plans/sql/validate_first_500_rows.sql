SELECT uri, batch_no, dataset, least(data_rows, 500) AS rows_checked,
       CASE WHEN len(missing_cols) = 0 AND coalesce(first_bad_row, 501) > 500 THEN 'passed' ELSE 'failed' END AS quick_status,
       CASE WHEN passed THEN 'passed' ELSE 'failed' END AS full_status, first_bad_row,
       quick_status = 'passed' AND NOT passed AS missed
FROM checked_files
