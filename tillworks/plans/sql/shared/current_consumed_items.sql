SELECT * FROM consumed_items
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY batch_no DESC, order_id DESC, user_id DESC, product_id DESC NULLS LAST,
             status DESC NULLS LAST, created_at DESC NULLS LAST, returned_at DESC NULLS LAST,
             shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST, sale_price DESC NULLS LAST) = 1
