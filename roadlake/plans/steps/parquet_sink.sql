-- uses: records
SELECT id, device_id, timestamp, speed::FLOAT AS speed, direction, vehicle_type,
    timezone('UTC', timestamp)::DATE AS event_date
FROM records
WHERE topic = 'gps_topic'
