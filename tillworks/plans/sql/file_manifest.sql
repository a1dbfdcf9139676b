SELECT uri, batch_no, split_part(uri, '/', 3) AS bucket, object_key, dataset,
       replace(split_part(uri, '/', -1), '.csv', '') AS file_stem, strlen(body) AS size_bytes, landed_at,
       'archive/' || object_key AS archive_key, 'quarantine/' || object_key AS quarantine_key
FROM data_files
