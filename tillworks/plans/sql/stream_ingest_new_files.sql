WITH loaded AS (
    SELECT 'orders' AS dataset, batch_no, order_id AS id FROM typed_orders
    UNION ALL SELECT 'order_items', batch_no, id FROM typed_items
    UNION ALL SELECT 'products', batch_no, id FROM typed_products)
SELECT dataset, batch_no, files_loaded, files_quarantined, count(id) AS rows_loaded, count(DISTINCT id) AS distinct_ids
FROM (SELECT dataset, batch_no, count(*) FILTER (passed) AS files_loaded, count(*) FILTER (NOT passed) AS files_quarantined
      FROM checked_files GROUP BY ALL)
LEFT JOIN loaded USING (dataset, batch_no) GROUP BY ALL
