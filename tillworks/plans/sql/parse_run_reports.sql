WITH elements AS (
    SELECT execution_id, generate_subscripts(summary, 1) AS position, unnest(summary) AS e
    FROM (SELECT execution_id, json_extract(document, '$.summary[*]') AS summary FROM logged_reports))
SELECT execution_id, coalesce(position, 0)::INTEGER AS position, document IS NOT NULL AS readable,
       event_id, validated_status,
       CASE WHEN json_type(e, '$.file_type') = 'VARCHAR' THEN e ->> '$.file_type' END AS file_type,
       CASE WHEN json_type(e, '$.total_files') LIKE '%BIGINT'
            THEN try_cast(e ->> '$.total_files' AS BIGINT) END AS total_files,
       CASE WHEN json_type(e, '$.number_validated') LIKE '%BIGINT'
            THEN try_cast(e ->> '$.number_validated' AS BIGINT) END AS number_validated,
       CASE WHEN json_type(e, '$.validation_success') = 'BOOLEAN'
            THEN (e ->> '$.validation_success')::BOOLEAN END AS validation_success,
       CASE WHEN json_type(e, '$.files_failed_to_validate') = 'ARRAY' THEN len(list_distinct(
           [f ->> '$' FOR f IN json_extract(e, '$.files_failed_to_validate[*]') IF json_type(f) = 'VARCHAR']))
       END AS failed_files
FROM logged_reports LEFT JOIN elements USING (execution_id)
