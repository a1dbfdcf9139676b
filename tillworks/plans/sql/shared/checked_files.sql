SELECT h.*, r.first_bad_row, coalesce(r.null_keys, []) AS null_keys,
       h.header IS NULL OR coalesce(r.malformed, false) AS unreadable,
       coalesce(len(h.missing_cols) = 0, false) AND r.first_bad_row IS NULL AS passed
FROM csv_headers h LEFT JOIN (
    SELECT uri, batch_no, bool_or(malformed) AS malformed,
           list_sort(list_distinct(flatten(list(null_keys)))) AS null_keys,
           min(row_no) FILTER (malformed OR len(null_keys) > 0) AS first_bad_row
    FROM checked_rows GROUP BY ALL) r USING (uri, batch_no)
