SELECT * FROM typed_products QUALIFY batch_no = min(batch_no) OVER ()
