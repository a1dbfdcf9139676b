SELECT dataset, header_line, missing_cols,
       list_sort(list_distinct(
           [n FOR n IN header IF n NOT IN required AND NOT (dataset = 'order_items' AND n = 'product_id')])) AS extra_cols,
       count(*) AS files, sum(data_rows)::BIGINT AS data_rows,
       min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM csv_headers WHERE header IS NOT NULL GROUP BY ALL
