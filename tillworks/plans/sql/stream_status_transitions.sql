SELECT order_id, batch_no, (row_number() OVER (PARTITION BY order_id ORDER BY batch_no))::INTEGER AS event_no,
       from_status, status AS to_status
FROM (SELECT *, lag(status) OVER timeline AS from_status FROM order_winners
      WINDOW timeline AS (PARTITION BY order_id ORDER BY batch_no)
      QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM from_status)
