SELECT batch_no, dataset, total_files, number_validated, validation_success FROM run_summaries
