SELECT batch_no, 'validation_summary_' || event_id AS report,
       json_object('event_id', event_id, 'validated_status', validated_status, 'summary', list(
           struct_pack(file_type, total_files, number_validated, files_failed_to_validate, validation_success)
           ORDER BY position))::VARCHAR AS document
FROM run_summaries GROUP BY batch_no, event_id, validated_status
