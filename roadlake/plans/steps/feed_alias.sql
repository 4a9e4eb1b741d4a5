-- uses: records
WITH vehicle AS (
    SELECT DISTINCT id, device_id, timestamp, location, speed::FLOAT AS speed, direction, make, model, year, fuel_type
    FROM records
    WHERE topic = 'vehicle_topic'
),
gps AS (
    SELECT DISTINCT id, device_id, timestamp, speed::FLOAT AS speed, direction, vehicle_type
    FROM records
    WHERE topic = 'gps_topic'
)
SELECT device_id, timestamp, vehicle.speed AS vehicle_speed, gps.speed AS gps_speed
FROM vehicle JOIN gps USING (device_id, timestamp)
