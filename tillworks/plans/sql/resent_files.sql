SELECT uri, batch_no, dataset, first_value(uri) OVER copies AS original_uri,
       first_value(batch_no) OVER copies AS original_batch_no, len(lines) - 1 AS data_rows
FROM data_files WHERE len(lines) > 1
WINDOW copies AS (PARTITION BY dataset, lines ORDER BY batch_no, landed_at, uri)
QUALIFY row_number() OVER copies > 1
