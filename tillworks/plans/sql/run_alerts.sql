SELECT execution_id, storefront, alert_type,
       'ETL Pipeline Alert: ' || CASE alert_type WHEN 'validator_error' THEN 'Validator Task Error'
           WHEN 'validation_failed' THEN 'Validation Failed' ELSE 'Spark Task Failed' END AS subject,
       CASE alert_type
           WHEN 'validator_error' THEN format('Validator ECS task failed unexpectedly at event time {}.', event_time)
           WHEN 'validation_failed'
               THEN format('Validation failed at event time {}. Check schema or data quality.', event_time)
           ELSE format('Spark transformation failed for file: {} at event time {}.',
                       coalesce(file_uri, 'unknown'), event_time) END AS message
FROM logged_reports WHERE alert_type IS NOT NULL
