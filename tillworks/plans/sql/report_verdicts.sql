SELECT execution_id, event_id, validated_status FROM logged_reports
