-- Each product's greatest row in each batch.
SELECT * FROM products WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, batch_no
    ORDER BY category DESC NULLS LAST, name DESC NULLS LAST, department DESC NULLS LAST,
             brand DESC NULLS LAST, retail_price DESC NULLS LAST, cost DESC NULLS LAST) = 1
