SELECT * FROM order_winners QUALIFY batch_no = min(batch_no) OVER (PARTITION BY order_id)
