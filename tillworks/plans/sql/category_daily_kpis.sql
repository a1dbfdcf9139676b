SELECT * EXCLUDE (n, returned) FROM one_batch_category_kpis
