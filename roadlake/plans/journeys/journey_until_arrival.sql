-- uses: planned_ticks
SELECT tick_id, journey_id, device_id, timestamp, latitude, longitude
FROM planned_ticks
WHERE timestamp IS NOT NULL
QUALIFY bool_or(has_arrived) OVER (PARTITION BY journey_id ORDER BY timestamp, tick_id) IS NOT TRUE
