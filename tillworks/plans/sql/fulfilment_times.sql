WITH durations AS (
    SELECT date_trunc('week', day)::DATE AS week_start, unnest(['ship', 'deliver', 'return']) AS stage,
           unnest([epoch_us(shipped_at) - epoch_us(created_at), epoch_us(delivered_at) - epoch_us(shipped_at),
                   epoch_us(returned_at) - epoch_us(delivered_at)]) AS micros
    FROM current_orders WHERE day IS NOT NULL)
SELECT week_start, stage, len(sorted) AS order_count, sorted[(50 * order_count + 99) // 100] AS p50_seconds,
       sorted[(90 * order_count + 99) // 100] AS p90_seconds, sorted[-1] AS max_seconds
FROM (SELECT week_start, stage, list_sort(list(micros // 1000000)) AS sorted FROM durations WHERE micros >= 0 GROUP BY ALL)
