SELECT f.uri, f.batch_no, coalesce(r.row_no, 0) AS row_no, f.dataset, r.line,
       CASE WHEN r.row_no IS NULL THEN 'no_rows' WHEN r.malformed THEN 'malformed'
            WHEN len(f.missing_cols) > 0 THEN 'missing_column' WHEN len(r.null_keys) > 0 THEN 'null_key'
            ELSE 'sound' END AS reason
FROM checked_files f LEFT JOIN checked_rows r USING (uri, batch_no) WHERE NOT f.passed
