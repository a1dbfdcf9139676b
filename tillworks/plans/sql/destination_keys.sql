SELECT uri, batch_no, 'archive/' || object_key AS archive_key, 'quarantine/' || object_key AS quarantine_key FROM data_files
