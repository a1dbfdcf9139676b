WITH arrivals AS (
    SELECT dataset, id, batch_no, min(day) AS day
    FROM (SELECT 'orders' AS dataset, order_id AS id, batch_no, day FROM order_rows_dated
          UNION ALL SELECT 'order_items', id, batch_no, day FROM item_rows_dated)
    WHERE id IS NOT NULL GROUP BY dataset, id, batch_no QUALIFY batch_no = min(batch_no) OVER (PARTITION BY dataset, id)),
sorted AS (
    SELECT dataset, batch_no, list_sort(list(((triggered_at AT TIME ZONE 'UTC')::DATE - day)::INTEGER)) AS lags
    FROM arrivals JOIN scheduled_runs USING (batch_no) WHERE day IS NOT NULL GROUP BY ALL)
SELECT dataset, batch_no, len(lags) AS records, lags[(50 * records + 99) // 100] AS p50_days,
       lags[(95 * records + 99) // 100] AS p95_days, lags[(99 * records + 99) // 100] AS p99_days,
       lags[-1] AS max_days, len([d FOR d IN lags IF d > 14]) AS late_records
FROM sorted
