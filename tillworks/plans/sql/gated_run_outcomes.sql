SELECT g.batch_no, g.event_id, g.is_open AS validated_status, count(f.uri) AS files_seen,
       count(*) FILTER (NOT f.passed) AS files_quarantined,
       count(*) FILTER (f.passed AND g.is_open) AS files_archived,
       count(*) FILTER (f.passed AND NOT g.is_open) AS files_waiting,
       coalesce(sum(f.data_rows) FILTER (f.passed AND g.is_open), 0)::BIGINT AS rows_loaded,
       CASE WHEN NOT g.is_open
            THEN 'Validation failed at event time ' || g.event_id || '. Check schema or data quality.' END AS alert
FROM run_gates g LEFT JOIN file_moves f ON f.batch_no <= g.batch_no AND coalesce(f.moved_by >= g.batch_no, true)
GROUP BY g.batch_no, g.event_id, g.is_open
