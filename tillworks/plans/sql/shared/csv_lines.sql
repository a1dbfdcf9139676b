-- Line 0 is the header. The fields of a line with broken quotes are null.
SELECT *, CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*)?)*') THEN [
           CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
           FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] END AS fields
FROM (SELECT uri, batch_no, dataset, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line FROM data_files)
