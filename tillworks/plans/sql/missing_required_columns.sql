SELECT uri, batch_no, unnest(missing_cols) AS column_name FROM csv_headers
