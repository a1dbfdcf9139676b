SELECT *, min(batch_no) OVER (PARTITION BY id) AS first_batch_no
FROM product_winners QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id)
