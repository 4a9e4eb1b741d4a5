-- uses: placed_records
SELECT device_id, timestamp, latitude, longitude, speed::FLOAT AS speed, direction
FROM placed_records
WHERE topic = 'vehicle_topic' AND device_id IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY timestamp DESC, broker_time DESC, msg_partition DESC, msg_offset DESC
) = 1
