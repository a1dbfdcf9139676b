SELECT * FROM stored_category_kpis
