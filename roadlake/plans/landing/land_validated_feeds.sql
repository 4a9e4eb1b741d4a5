-- uses: verdicts
SELECT feed, id, device_id, timestamp,
    if(feed = 'weather', coalesce(wind_speed_kph, wind_speed_kmh), NULL)::FLOAT AS wind_speed_kph,
    if(feed = 'emergency', severity, NULL) AS severity,
    if(feed = 'emergency', status, NULL) AS status
FROM verdicts
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY broker_time, msg_partition, msg_offset) = 1
