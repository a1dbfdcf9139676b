SELECT * FROM csv_cells SEMI JOIN (FROM checked_files WHERE passed) USING (uri, batch_no)
