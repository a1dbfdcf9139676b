SELECT id, (row_number() OVER timeline)::INTEGER AS version_no, category, name, department, brand, retail_price, cost,
       batch_no AS valid_from, lead(batch_no) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT * FROM product_winners
      QUALIFY (category, name, department, brand, retail_price, cost) IS DISTINCT FROM
              lag((category, name, department, brand, retail_price, cost)) OVER (PARTITION BY id ORDER BY batch_no))
WINDOW timeline AS (PARTITION BY id ORDER BY batch_no)
