-- uses: records
SELECT id, device_id, timestamp, speed::FLOAT AS speed, direction, vehicle_type FROM records WHERE topic = 'gps_topic'
