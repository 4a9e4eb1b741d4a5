-- uses: records
SELECT topic, msg_partition, msg_offset, id, device_id, doc ->> 'timestamp' AS timestamp, location, camera_id, snapshot
FROM records
WHERE topic = 'traffic_topic'
