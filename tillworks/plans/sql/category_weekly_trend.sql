WITH weekly AS (
    SELECT category, date_trunc('week', day)::DATE AS week_start, (sum(sale_price) * 100)::HUGEINT AS cents
    FROM sold_items WHERE day IS NOT NULL AND sale_price IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT w.*, coalesce(p.cents, 0) AS previous, sum(w.cents) OVER (PARTITION BY w.week_start) AS whole,
           sum(w.cents) OVER (PARTITION BY w.category ORDER BY w.week_start) AS to_date
    FROM weekly w LEFT JOIN weekly p ON p.category IS NOT DISTINCT FROM w.category AND p.week_start = w.week_start - 7)
SELECT category, week_start, (cents::BIGINT * 0.01)::DECIMAL(18,2) AS revenue,
       (((20000 * cents + sign(cents) * abs(whole)) // nullif(2 * whole, 0))::BIGINT * 0.01)::DECIMAL(18,2) AS share_pct,
       (previous::BIGINT * 0.01)::DECIMAL(18,2) AS previous_revenue,
       CASE WHEN previous > 0 THEN
           (((20000 * (cents - previous) + sign(cents - previous) * previous) // (2 * previous))::BIGINT * 0.01)
       END::DECIMAL(18,2) AS growth_pct,
       (to_date::BIGINT * 0.01)::DECIMAL(18,2) AS revenue_to_date
FROM compared
