WITH waits AS (
    SELECT o.* EXCLUDE (batch_no),
           (SELECT min(i.run) FROM consumed_items i WHERE i.order_id = o.order_id AND i.run >= o.run) AS released_by
    FROM consumed_orders o),
pending AS (
    SELECT DISTINCT g.batch_no, w.* EXCLUDE (run, released_by)
    FROM run_gates g JOIN waits w ON w.run <= g.batch_no AND coalesce(w.released_by > g.batch_no, true)),
kpis AS (
    SELECT i.run, sum(i.sale_price) AS revenue,
           o.day IS NOT NULL AND revenue IS NOT NULL AND sum(o.num_of_item) IS NOT NULL AS written
    FROM consumed_items i
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (run) FROM waits) o ON o.order_id = i.order_id AND o.released_by = i.run
    GROUP BY i.run, o.day),
journal AS (
    SELECT g.batch_no,
           (SELECT count(*) FROM consumed_orders WHERE run = g.batch_no) AS order_rows,
           (SELECT count(*) FROM consumed_items WHERE run = g.batch_no) AS item_rows,
           (SELECT count(*) FROM pending p WHERE p.batch_no = g.batch_no) AS pending_after,
           (SELECT count(*) FROM kpis WHERE run = g.batch_no AND written) AS kpi_rows_written,
           (SELECT count(*) FROM kpis WHERE run = g.batch_no AND NOT written) AS kpi_rows_rejected,
           (SELECT coalesce(sum(revenue), 0)::DECIMAL(18,2) FROM kpis WHERE run = g.batch_no AND written) AS revenue_written
    FROM run_gates g WHERE g.is_open)
SELECT batch_no, order_rows, item_rows, lag(pending_after, 1, 0) OVER (ORDER BY batch_no) AS pending_before,
       pending_after, kpi_rows_written, kpi_rows_rejected, revenue_written
FROM journal
