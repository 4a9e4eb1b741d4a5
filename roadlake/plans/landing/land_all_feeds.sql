-- uses: records
SELECT feed, id, device_id, timestamp, if(feed = 'gps', NULL, location) AS location
FROM records
WHERE topic IN ('vehicle_topic', 'gps_topic', 'traffic_topic', 'weather_topic', 'emergency_topic')
