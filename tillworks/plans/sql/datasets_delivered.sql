SELECT b.batch_no, d.dataset, EXISTS (FROM data_files f WHERE f.batch_no = b.batch_no AND f.dataset = d.dataset) AS present
FROM (SELECT batch_no FROM drop_files UNION SELECT batch_no FROM scheduled_runs) b JOIN dataset_rules d ON true
