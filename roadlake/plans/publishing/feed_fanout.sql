-- uses: record_ids
WITH wide AS (SELECT * FROM (SELECT DISTINCT * FROM ticks) JOIN record_ids USING (tick_id))
SELECT tick_id, feed, id, device_id, timestamp, latitude, longitude, speed, direction, make, model, year, fuel_type
FROM wide WHERE feed = 'vehicle'
UNION ALL BY NAME
SELECT tick_id, feed, id, device_id, timestamp, gps_speed AS speed, direction,
    coalesce(vehicle_type, 'private') AS vehicle_type
FROM wide WHERE feed = 'gps'
UNION ALL BY NAME
SELECT tick_id, feed, id, device_id, timestamp, latitude, longitude, camera_id
FROM wide WHERE feed = 'traffic'
UNION ALL BY NAME
SELECT tick_id, feed, id, device_id, timestamp, latitude, longitude,
    round(temperature_celsius, 1) AS temperature_celsius, humidity_percent, condition,
    round(precipitation_mm, 1) AS precipitation_mm, round(wind_speed_kmh, 1) AS wind_speed_kmh, air_quality_index
FROM wide WHERE feed = 'weather'
UNION ALL BY NAME
SELECT tick_id, feed, id, device_id, timestamp, latitude, longitude, incident_type AS type, severity, status,
    description
FROM wide WHERE feed = 'emergency'
