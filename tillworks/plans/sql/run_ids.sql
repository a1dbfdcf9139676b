SELECT execution_id, event_time::VARCHAR AS event_id FROM logged_reports
