WITH records AS (
    SELECT 'orders' AS dataset, order_id AS record_id, *, num_of_item >= 1 AS amount_ok FROM current_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS dataset, id AS record_id, *, sale_price >= 0 AS amount_ok FROM current_items)
SELECT dataset, record_id, unnest(list_distinct([
           CASE WHEN created_at IS NULL THEN 'no_created_at' END,
           CASE WHEN shipped_at < created_at THEN 'shipped_before_created' END,
           CASE WHEN delivered_at < shipped_at THEN 'delivered_before_shipped' END,
           CASE WHEN returned_at < delivered_at THEN 'returned_before_delivered' END,
           CASE WHEN status = 'returned' AND returned_at IS NULL THEN 'returned_without_time' END,
           CASE WHEN (status IN ('processing', 'shipped', 'delivered', 'returned', 'cancelled')) IS NOT TRUE
                THEN 'unknown_status' END,
           CASE WHEN amount_ok IS NOT TRUE THEN 'bad_amount' END])) AS rule,
       batch_no
FROM records
