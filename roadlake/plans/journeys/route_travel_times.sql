-- uses: planned_ticks
WITH travels AS (
    SELECT route_id, route_name, journey_id,
        min((epoch_us(timestamp) - epoch_us(start_time)) // 1_000_000) FILTER (has_arrived) AS seconds
    FROM planned_ticks
    WHERE is_usable AND timestamp >= start_time
    GROUP BY ALL
)
SELECT route_id, route_name, count(*) AS journeys, count(seconds) AS arrived,
    list(seconds ORDER BY seconds)[(50 * arrived + 99) // 100] AS p50_s,
    list(seconds ORDER BY seconds)[(90 * arrived + 99) // 100] AS p90_s
FROM travels
GROUP BY route_id, route_name
