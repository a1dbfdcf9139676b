SELECT uri, batch_no,
       CASE WHEN f.passed IS NULL THEN 'ignored' WHEN f.moved_by IS NULL THEN 'waiting'
            WHEN f.passed THEN 'archived' ELSE 'quarantined' END AS state,
       CASE state WHEN 'archived' THEN 'archive/' WHEN 'quarantined' THEN 'quarantine/' ELSE '' END
       || CASE WHEN uri LIKE '%/%/%/%' THEN regexp_replace(uri, '^([^/]*/){3}', '') END AS final_key,
       f.moved_by
FROM drop_files LEFT JOIN file_moves f USING (uri, batch_no)
