WITH RECURSIVE edges AS MATERIALIZED (
    SELECT a, b, together, together / sum(together) OVER (PARTITION BY a) AS share FROM product_pairs WHERE together >= 2),
nodes AS MATERIALIZED (SELECT a, count(*) AS links, sum(together)::BIGINT AS strength FROM edges GROUP BY a),
scores(iteration, a, score) AS (
    SELECT 0, a, 1 / (SELECT count(*) FROM nodes) FROM nodes
    UNION ALL
    SELECT s.iteration + 1, e.b, 0.15::DOUBLE / (SELECT count(*) FROM nodes) + 0.85::DOUBLE * sum(s.score * e.share)
    FROM scores s JOIN edges e USING (a) WHERE s.iteration < 20 GROUP BY s.iteration, e.b)
SELECT a AS product_id, links, strength, score FROM nodes JOIN scores USING (a) WHERE iteration = 20
