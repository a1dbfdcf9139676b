SELECT * EXCLUDE (batch_no), count(*) AS copies, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM shop_orders GROUP BY ALL
