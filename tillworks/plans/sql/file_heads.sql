SELECT uri, batch_no, row_no, line FROM csv_lines WHERE row_no BETWEEN 1 AND 500
