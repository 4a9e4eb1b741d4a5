-- uses: places
WITH samples AS (
    SELECT DISTINCT device_id, timestamp, latitude, longitude, speed::DOUBLE AS speed,
        floor(latitude * 100)::INTEGER AS lat_cell, floor(longitude * 100)::INTEGER AS lon_cell
    FROM vehicle_data JOIN places USING (location)
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND speed BETWEEN 0 AND 250
),
hourly AS (
    SELECT lat_cell, lon_cell, hour(timezone('UTC', timestamp))::INTEGER AS hour_of_day, count(*) AS samples,
        avg(speed) AS mean_speed
    FROM samples
    GROUP BY ALL
),
free AS (
    SELECT lat_cell, lon_cell, list(speed ORDER BY speed)[(85 * count(*) + 99) // 100] AS free_flow_speed
    FROM samples
    GROUP BY ALL
)
SELECT *, mean_speed / nullif(free_flow_speed, 0) AS speed_ratio FROM hourly JOIN free USING (lat_cell, lon_cell)
