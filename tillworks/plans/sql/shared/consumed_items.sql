SELECT i.* EXCLUDE (uri, row_no, bad_values), (created_at AT TIME ZONE 'UTC')::DATE AS day, m.moved_by AS run
FROM typed_items i JOIN file_moves m USING (uri, batch_no) WHERE m.moved_by IS NOT NULL
