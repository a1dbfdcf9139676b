-- cells holds the fields with null words turned into nulls.
SELECT l.uri, l.batch_no, l.dataset, l.row_no, l.line, h.header, h.required, h.missing_cols,
       coalesce(len(l.fields) > len(h.header), true) AS malformed,
       [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN f END
        FOR f IN l.fields] AS cells,
       h.not_null
FROM csv_lines l JOIN csv_headers h USING (uri, batch_no) WHERE l.row_no > 0
