-- uses: records
SELECT id, device_id, timestamp, location, camera_id, snapshot FROM records WHERE topic = 'traffic_topic'
