SELECT f.uri, f.batch_no, f.dataset, f.object_key, greatest(coalesce(len(f.lines), 0) - 1, 0) AS data_rows,
       h.line AS header_line, h.fields AS header, r.required, r.not_null,
       CASE WHEN h.fields IS NOT NULL THEN list_sort([c FOR c IN r.required IF c NOT IN h.fields]) END AS missing_cols
FROM data_files f JOIN dataset_rules r USING (dataset)
LEFT JOIN (FROM csv_lines WHERE row_no = 0) h USING (uri, batch_no)
