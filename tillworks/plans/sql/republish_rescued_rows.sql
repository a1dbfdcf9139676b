WITH sound AS (
    SELECT uri, batch_no, row_no, f.header, f.names
    FROM repaired_files f JOIN csv_rows r USING (uri, batch_no)
    WHERE batch_no <= (SELECT max(batch_no) FROM scheduled_runs) AND list_has_all(f.names, f.required)
      AND NOT r.malformed AND len([c FOR c IN f.not_null IF r.cells[list_position(f.names, c)] IS NULL]) = 0),
rescued AS MATERIALIZED (
    SELECT dataset, batch_no, max(text) FILTER (name = 'id') AS id, max(text) FILTER (name = 'order_id') AS order_id,
           max(text) FILTER (name = 'user_id') AS user_id, max(text) FILTER (name = 'product_id') AS product_id,
           max(text) FILTER (name = 'status') AS status, max(as_time) FILTER (name = 'created_at') AS created_at,
           max(as_time) FILTER (name = 'returned_at') AS returned_at,
           max(as_time) FILTER (name = 'shipped_at') AS shipped_at,
           max(as_time) FILTER (name = 'delivered_at') AS delivered_at,
           max(as_int) FILTER (name = 'num_of_item') AS num_of_item,
           max(as_money) FILTER (name = 'sale_price') AS sale_price
    FROM (SELECT *, list_position(header, column_name) AS place, names[place] AS name
          FROM csv_cells JOIN sound USING (uri, batch_no, row_no))
    WHERE list_position(names, name) = place GROUP BY dataset, uri, batch_no, row_no),
known_orders AS (
    SELECT * FROM (SELECT *, unnest([false, true]) AS afterwards FROM consumed_orders
                   UNION ALL BY NAME SELECT *, true AS afterwards FROM rescued WHERE dataset = 'orders')
    QUALIFY row_number() OVER (
        PARTITION BY afterwards, order_id
        ORDER BY batch_no DESC, user_id DESC, status DESC NULLS LAST, created_at DESC NULLS LAST,
                 returned_at DESC NULLS LAST, shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST,
                 num_of_item DESC NULLS LAST) = 1),
known_items AS (
    SELECT * FROM (SELECT *, unnest([false, true]) AS afterwards FROM consumed_items
                   UNION ALL BY NAME SELECT *, true AS afterwards FROM rescued WHERE dataset = 'order_items')
    QUALIFY row_number() OVER (
        PARTITION BY afterwards, id
        ORDER BY batch_no DESC, order_id DESC, user_id DESC, product_id DESC NULLS LAST,
                 status DESC NULLS LAST, created_at DESC NULLS LAST, returned_at DESC NULLS LAST,
                 shipped_at DESC NULLS LAST, delivered_at DESC NULLS LAST, sale_price DESC NULLS LAST) = 1),
days AS MATERIALIZED (
    SELECT afterwards, (o.created_at AT TIME ZONE 'UTC')::DATE::VARCHAR AS order_date,
           count(DISTINCT order_id) AS total_orders,
           sum(o.num_of_item)::BIGINT AS total_items_sold,
           ((20000 * count(*) FILTER (o.status = 'returned') + total_orders) // nullif(2 * total_orders, 0)
            * 0.01)::DECIMAL(18,2) AS return_rate,
           count(DISTINCT o.user_id) AS unique_customers,
           sum(i.sale_price)::DECIMAL(18,2) AS total_revenue
    FROM known_items i JOIN known_orders o USING (afterwards, order_id) WHERE o.created_at IS NOT NULL
    GROUP BY afterwards, order_date HAVING total_items_sold IS NOT NULL AND total_revenue IS NOT NULL)
SELECT order_date, a.total_orders, a.total_items_sold, a.return_rate, a.unique_customers, a.total_revenue,
       (coalesce(a.total_revenue, 0) - coalesce(b.total_revenue, 0))::DECIMAL(18,2) AS revenue_change
FROM (FROM days WHERE afterwards) a FULL JOIN (FROM days WHERE NOT afterwards) b USING (order_date)
