-- uses: placed_records
SELECT topic, msg_partition, msg_offset, id, location, latitude, longitude
FROM placed_records WHERE topic = 'vehicle_topic'
