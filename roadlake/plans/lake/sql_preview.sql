-- uses: records
SELECT id, device_id, timestamp, location, speed::FLOAT AS speed, direction, make, model, year, fuel_type
FROM records
WHERE topic = 'vehicle_topic'
ORDER BY timestamp, id, device_id, location, speed, direction, make, model, year, fuel_type
LIMIT 10
