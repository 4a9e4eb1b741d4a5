-- uses: camera_transits
WITH RECURSIVE links AS (
    SELECT from_camera, to_camera, seconds[(transits + 1) // 2] AS cost
    FROM camera_transits
    WHERE devices >= 2 AND from_camera != to_camera
),
walks AS (
    SELECT from_camera, to_camera, cost AS travel_s, 1 AS hops FROM links WHERE cost <= 1800
    UNION ALL
    SELECT w.from_camera, l.to_camera, min(travel_s + cost), hops + 1
    FROM walks w JOIN links l ON w.to_camera = l.from_camera
    WHERE travel_s + cost <= 1800 AND hops < (SELECT count(DISTINCT from_camera) FROM links)
    GROUP BY ALL
)
SELECT * FROM walks
WHERE from_camera != to_camera
QUALIFY row_number() OVER (PARTITION BY from_camera, to_camera ORDER BY travel_s, hops) = 1
