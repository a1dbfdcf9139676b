WITH held AS (SELECT DISTINCT order_id, category FROM sold_items WHERE order_id IS NOT NULL AND category IS NOT NULL),
ones AS (SELECT order_id, [category] AS members FROM held),
twos AS (SELECT order_id, members || [category] AS members FROM ones s JOIN held USING (order_id) WHERE category > s.members[1]),
threes AS (
    SELECT order_id, members || [category] AS members FROM twos s JOIN held USING (order_id) WHERE category > s.members[2]),
fours AS (
    SELECT order_id, members || [category] AS members FROM threes s JOIN held USING (order_id) WHERE category > s.members[3])
SELECT members[1] AS category_1, members[2] AS category_2, members[3] AS category_3, members[4] AS category_4,
       len(members)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM held) AS support
FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT count(DISTINCT order_id) FROM held)
