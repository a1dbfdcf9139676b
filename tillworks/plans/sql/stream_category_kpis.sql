SELECT * FROM complete_category_days
