SELECT DISTINCT batch_no, event_id, validated_status FROM run_summaries
