-- uses: timely_records
WITH windowed AS (
    SELECT *, make_timestamptz((epoch_us(timestamp) // 600_000_000 - unnest([0, 1, 2])) * 600_000_000) AS window_start
    FROM timely_records
    WHERE topic = 'weather_topic' AND air_quality_index BETWEEN 0 AND 500 AND latitude IS NOT NULL
)
SELECT window_start, lat_cell, lon_cell, count(*) AS records, avg(air_quality_index) AS mean_aqi,
    max(air_quality_index) AS max_aqi
FROM windowed
GROUP BY ALL
HAVING count(*) >= 3 AND mean_aqi > 100
