-- uses: records
SELECT topic, msg_partition, msg_offset, id,
    if(feed = 'weather', coalesce(wind_speed_kph, wind_speed_kmh), NULL)::FLOAT AS wind_speed_kph,
    if(feed = 'emergency', severity, NULL) AS severity,
    if(feed = 'emergency', status, NULL) AS status,
    if(feed = 'emergency', description, NULL) AS description
FROM records
WHERE topic IN ('vehicle_topic', 'gps_topic', 'traffic_topic', 'weather_topic', 'emergency_topic')
