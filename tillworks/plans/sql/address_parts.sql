SELECT uri, batch_no, split_part(uri, '/', 3) AS bucket, object_key,
       replace(split_part(uri, '/', -1), '.csv', '') AS file_stem
FROM data_files
