SELECT order_id, user_id, status, created_at, num_of_item, first_batch_no,
       (SELECT count(*) FROM scheduled_runs r WHERE r.batch_no >= o.first_batch_no) AS runs_waited,
       ((SELECT (max(triggered_at) AT TIME ZONE 'UTC')::DATE FROM scheduled_runs) - day)::INTEGER AS age_days
FROM current_orders o ANTI JOIN order_items USING (order_id)
