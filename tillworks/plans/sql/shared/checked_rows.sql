SELECT *, CASE WHEN malformed THEN []
               ELSE [c FOR c IN not_null IF c IN header AND cells[list_position(header, c)] IS NULL] END AS null_keys
FROM csv_rows
