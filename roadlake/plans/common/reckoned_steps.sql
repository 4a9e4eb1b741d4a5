WITH planned AS (
    SELECT *, if(planned_steps > 0, planned_steps, 100) AS steps,
        dest_lat IS NOT NULL AND dest_lon IS NOT NULL AS has_goal,
        if(has_goal, (dest_lat - origin_lat) / steps, 0) + if(isfinite(d_lat), d_lat, 0) AS north,
        if(has_goal, (dest_lon - origin_lon) / steps, 0) + if(isfinite(d_lon), d_lon, 0) AS east
    FROM (SELECT DISTINCT * FROM journey_steps)
    LEFT JOIN journeys USING (journey_id)
    LEFT JOIN routes USING (route_id)
)
SELECT *,
    make_timestamptz(epoch_us(start_time) + 1_000_000 * sum(coalesce(elapsed_s, 0)) OVER so_far::BIGINT) AS timestamp,
    origin_lat + sum(north) OVER so_far AS latitude,
    origin_lon + sum(east) OVER so_far AS longitude
FROM planned
WINDOW so_far AS (PARTITION BY journey_id ORDER BY step_no)
