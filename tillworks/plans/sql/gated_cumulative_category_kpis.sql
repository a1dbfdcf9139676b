SELECT * FROM consumed_category_days
