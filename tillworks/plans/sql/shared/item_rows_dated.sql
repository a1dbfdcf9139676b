SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM order_items
