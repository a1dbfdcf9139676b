SELECT uri, batch_no, landed_at, body, 'quarantine/' || object_key AS final_key, dataset
FROM data_files SEMI JOIN (FROM checked_files WHERE NOT passed) USING (uri, batch_no)
