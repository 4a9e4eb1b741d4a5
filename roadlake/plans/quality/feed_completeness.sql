-- uses: lake_rows
WITH seen AS (
    SELECT device_id, timestamp, list(DISTINCT feed) AS feeds
    FROM lake_rows
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, timezone('UTC', timestamp)::DATE AS event_date, count(*) AS ticks,
    count(*) FILTER ('vehicle' IN feeds) AS vehicle_ticks,
    count(*) FILTER ('gps' IN feeds) AS gps_ticks,
    count(*) FILTER ('traffic' IN feeds) AS traffic_ticks,
    count(*) FILTER ('weather' IN feeds) AS weather_ticks,
    count(*) FILTER ('emergency' IN feeds) AS emergency_ticks,
    count(*) FILTER (len(feeds) = 5) AS complete_ticks
FROM seen
GROUP BY ALL
