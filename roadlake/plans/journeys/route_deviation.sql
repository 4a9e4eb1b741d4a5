-- uses: planned_ticks
WITH deviations AS (
    SELECT journey_id, route_id,
        (longitude - origin_lon) * cos(radians(origin_lat)) * 111.195 AS x, (latitude - origin_lat) * 111.195 AS y,
        (dest_lon - origin_lon) * cos(radians(origin_lat)) * 111.195 AS dx, (dest_lat - origin_lat) * 111.195 AS dy,
        if(dx = 0 AND dy = 0, 0, least(1, greatest(0, (x * dx + y * dy) / (dx * dx + dy * dy)))) AS share,
        sqrt((x - share * dx) ^ 2 + (y - share * dy) ^ 2) AS km
    FROM planned_ticks
    WHERE is_usable
)
SELECT journey_id, route_id, count(*) AS ticks, avg(km) AS mean_km, max(km) AS max_km,
    count(*) FILTER (km > 1) AS off_route_ticks
FROM deviations
GROUP BY ALL
