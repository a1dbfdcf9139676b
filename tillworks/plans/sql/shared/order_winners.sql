-- Each order's greatest row in each batch.
SELECT * FROM order_rows_dated WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, batch_no
    ORDER BY user_id DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST,
             returned_at DESC NULLS LAST, shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
             num_of_item DESC NULLS LAST) = 1
