SELECT * FROM products QUALIFY batch_no = min(batch_no) OVER ()
