-- uses: timely_records
SELECT make_timestamptz(epoch_us(timestamp) // 300_000_000 * 300_000_000) AS window_start, lat_cell, lon_cell,
    count(*) AS records, avg(speed) AS mean_speed, max(speed) AS max_speed,
    count(*) FILTER (speed < 1) AS stopped_records
FROM timely_records
WHERE topic = 'vehicle_topic' AND speed BETWEEN 0 AND 250 AND latitude IS NOT NULL
GROUP BY ALL
