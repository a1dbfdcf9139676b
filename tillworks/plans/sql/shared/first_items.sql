SELECT * FROM item_winners QUALIFY batch_no = min(batch_no) OVER (PARTITION BY id)
