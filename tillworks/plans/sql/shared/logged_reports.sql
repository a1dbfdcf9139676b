SELECT *, floor(epoch(triggered_at))::BIGINT AS event_time,
       CASE WHEN json_type(document, '$.event_id') = 'VARCHAR' THEN document ->> '$.event_id' END AS event_id,
       CASE WHEN json_type(document, '$.validated_status') = 'BOOLEAN'
            THEN (document ->> '$.validated_status')::BOOLEAN END AS validated_status,
       CASE WHEN validator_exit IS DISTINCT FROM 0 OR document IS NULL THEN 'validator_error'
            WHEN validated_status IS NOT TRUE THEN 'validation_failed'
            WHEN transform_exit IS DISTINCT FROM 0 THEN 'transform_error' END AS alert_type
FROM (SELECT DISTINCT *, CASE WHEN json_valid(report) AND regexp_matches(report, '^\s*\{') THEN report END AS document
      FROM execution_log)
