SELECT batch_no, floor(epoch(triggered_at))::BIGINT::VARCHAR AS event_id, row_number() OVER (ORDER BY batch_no) AS n
FROM scheduled_runs
