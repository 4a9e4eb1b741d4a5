-- uses: close_points
WITH RECURSIVE links AS (
    SELECT device_a, device_b
    FROM close_points
    GROUP BY ALL
    HAVING count(DISTINCT floor(epoch(least(time_a, time_b)) / 60)) >= 15
),
arcs(device_id, partner) AS (SELECT device_a, device_b FROM links UNION ALL SELECT device_b, device_a FROM links),
reached(device_id, other) AS (
    SELECT device_id, device_id FROM arcs
    UNION
    SELECT reached.device_id, partner FROM reached JOIN arcs ON other = arcs.device_id
)
SELECT device_id, min(other) AS group_id, count(DISTINCT other) AS group_size, count(DISTINCT partner) AS partners
FROM reached JOIN arcs USING (device_id)
GROUP BY ALL
