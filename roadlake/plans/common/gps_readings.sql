SELECT device_id, timestamp, max(speed)::DOUBLE AS speed
FROM gps_data
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND speed BETWEEN 0 AND 250
GROUP BY ALL
