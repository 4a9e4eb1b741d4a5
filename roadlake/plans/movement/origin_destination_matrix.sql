-- uses: legs
WITH trips AS (
    SELECT device_id, trip_no, min(struct_pack(timestamp, latitude, longitude)) AS a,
        max(struct_pack(timestamp, latitude, longitude)) AS b
    FROM legs
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT floor(a.latitude * 10)::INTEGER AS from_lat_cell, floor(a.longitude * 10)::INTEGER AS from_lon_cell,
    floor(b.latitude * 10)::INTEGER AS to_lat_cell, floor(b.longitude * 10)::INTEGER AS to_lon_cell,
    count(*) AS trips, count(DISTINCT device_id) AS devices,
    avg(epoch_us(b.timestamp) - epoch_us(a.timestamp)) / 60e6 AS mean_minutes
FROM trips
GROUP BY ALL
