SELECT uri, batch_no, unnest(null_keys) AS column_name FROM checked_files
