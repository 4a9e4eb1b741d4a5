-- uses: legs
WITH RECURSIVE edges AS (
    SELECT [floor(lat0 * 100), floor(lon0 * 100)]::INTEGER[] AS source,
        [floor(latitude * 100), floor(longitude * 100)]::INTEGER[] AS target, count(DISTINCT device_id) AS weight
    FROM legs
    WHERE us <= 120e6 AND source != target
    GROUP BY ALL
),
nodes AS (SELECT node, count(*) OVER () AS n FROM (SELECT source AS node FROM edges UNION SELECT target FROM edges)),
shares AS MATERIALIZED (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share FROM edges
    UNION ALL
    SELECT a.node, b.node, 1 / a.n FROM (SELECT * FROM nodes ANTI JOIN edges ON node = source) a, nodes b
    UNION ALL
    SELECT node, node, 0 FROM nodes
),
scores AS (
    SELECT 0 AS iteration, node, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON node = source
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT node[1] AS lat_cell, node[2] AS lon_cell, score FROM scores WHERE iteration = 20
