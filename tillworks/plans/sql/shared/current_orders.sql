SELECT *, min(batch_no) OVER (PARTITION BY order_id) AS first_batch_no
FROM order_winners QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_id)
