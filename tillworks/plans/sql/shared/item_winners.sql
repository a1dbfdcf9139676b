-- Each item's greatest row in each batch.
SELECT * FROM item_rows_dated WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, batch_no
    ORDER BY order_id DESC NULLS LAST, user_id DESC NULLS LAST, product_id DESC NULLS LAST,
             status DESC NULLS LAST, created_at DESC NULLS LAST, returned_at DESC NULLS LAST,
             shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST, sale_price DESC NULLS LAST) = 1
