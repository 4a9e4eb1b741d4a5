-- uses: places
WITH samples AS (
    SELECT DISTINCT device_id, timestamp, latitude, longitude, air_quality_index::DOUBLE AS aqi,
        floor(latitude * 10)::INTEGER AS lat_cell, floor(longitude * 10)::INTEGER AS lon_cell,
        floor(epoch(timestamp) / 3600)::BIGINT AS hour_no
    FROM weather_data JOIN places USING (location)
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND air_quality_index BETWEEN 0 AND 500
),
hours AS (SELECT lat_cell, lon_cell, hour_no, count(*) AS samples, avg(aqi) AS mean_aqi FROM samples GROUP BY ALL)
SELECT lat_cell, lon_cell, make_timestamptz(h.hour_no * 3_600_000_000) AS hour_start, h.samples, mean_aqi,
    count(*) AS samples_24h, avg(aqi) AS mean_aqi_24h, max(aqi) AS max_aqi_24h
FROM hours h JOIN samples s USING (lat_cell, lon_cell)
WHERE h.hour_no - s.hour_no BETWEEN 0 AND 23
GROUP BY ALL
