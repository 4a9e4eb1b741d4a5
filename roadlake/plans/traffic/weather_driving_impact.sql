-- uses: speed_readings
WITH conditions AS (
    SELECT device_id, timestamp, min(nullif(lower(trim(condition, ' ')), '')) AS reported FROM weather_data GROUP BY ALL
)
SELECT coalesce(reported, 'unknown') AS condition, count(*) AS readings, avg(speed) AS mean_speed,
    stddev_pop(speed) AS stddev_speed, count(incident) AS incident_readings,
    1000 * count(incident) / count(*) AS incidents_per_1000
FROM speed_readings
LEFT JOIN conditions USING (device_id, timestamp)
LEFT JOIN (SELECT DISTINCT device_id, timestamp, true AS incident FROM emergency_data) USING (device_id, timestamp)
GROUP BY ALL
