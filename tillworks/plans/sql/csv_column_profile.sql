WITH expected AS (
    SELECT uri, batch_no, row_no, dataset, unnest(required) AS column_name FROM csv_rows WHERE NOT malformed),
judged AS (
    SELECT e.dataset, e.batch_no, e.column_name, c.text,
           CASE WHEN c.dataset IS NULL THEN 'absent' WHEN c.text IS NULL THEN 'null'
                WHEN ends_with(e.column_name, '_at') AND as_time IS NULL
                  OR e.column_name = 'num_of_item' AND as_int IS NULL
                  OR e.column_name IN ('sale_price', 'retail_price', 'cost') AND as_money IS NULL THEN 'unconvertible'
                ELSE 'valid' END AS state
    FROM expected e LEFT JOIN csv_cells c USING (uri, batch_no, row_no, column_name))
SELECT dataset, batch_no, column_name, count(*) AS row_count,
       count(*) FILTER (state = 'absent') AS absent_count, count(*) FILTER (state = 'null') AS null_count,
       count(*) FILTER (state = 'unconvertible') AS unconvertible_count, count(*) FILTER (state = 'valid') AS valid_count,
       count(DISTINCT text) AS distinct_values, max(length(text))::INTEGER AS max_length
FROM judged GROUP BY ALL
