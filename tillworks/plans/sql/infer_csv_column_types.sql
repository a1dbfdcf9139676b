SELECT dataset, batch_no, column_name, files, count(text) AS value_count,
       CASE count(text) WHEN 0 THEN 'string' WHEN count(as_int) THEN 'int' WHEN count(as_bigint) THEN 'bigint'
            WHEN count(*) FILTER (is_number) THEN 'double' WHEN count(as_time) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM (SELECT dataset, batch_no, column_name, count(*) AS files
      FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM checked_files WHERE passed) GROUP BY ALL)
LEFT JOIN valid_cells USING (dataset, batch_no, column_name)
GROUP BY dataset, batch_no, column_name, files
