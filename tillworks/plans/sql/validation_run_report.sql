SELECT * EXCLUDE (position) FROM run_summaries
