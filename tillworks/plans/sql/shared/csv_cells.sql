-- One row per well-formed row and header name, with what its text converts to.
SELECT *,
       CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS INTEGER) END AS as_int,
       CASE WHEN regexp_full_match(text, '-?[0-9]+') THEN try_cast(text AS BIGINT) END AS as_bigint,
       regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS is_number,
       CASE WHEN is_number THEN try_cast(text AS DECIMAL(18,2)) END AS as_money,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
                 AND NOT starts_with(text, '0000')
            THEN try_cast(rtrim(text, 'Z') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS as_time
FROM (SELECT uri, batch_no, dataset, row_no, column_name, cells[list_position(header, column_name)] AS text
      FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM csv_rows WHERE NOT malformed))
