SELECT *, CASE WHEN header_ok AND rescued_rows = total_rows THEN 'recovered' WHEN rescued_rows > 0 THEN 'partial'
               ELSE 'lost' END AS outcome
FROM (SELECT f.uri, f.batch_no, f.dataset, coalesce(list_has_all(f.names, f.required), false) AS header_ok,
             count(r.row_no) AS total_rows,
             count(*) FILTER (list_has_all(f.names, f.required) AND NOT r.malformed
                 AND len([c FOR c IN f.not_null IF r.cells[list_position(f.names, c)] IS NULL]) = 0) AS rescued_rows
      FROM repaired_files f LEFT JOIN csv_rows r USING (uri, batch_no) GROUP BY ALL)
