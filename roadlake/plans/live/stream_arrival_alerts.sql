-- uses: planned_ticks
SELECT journey_id, journey_device AS device_id, route_id, tick_id, timestamp AS arrived_at
FROM planned_ticks
WHERE has_arrived AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY journey_id ORDER BY timestamp, tick_id) = 1
