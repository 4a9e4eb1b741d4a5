-- uses: objects
SELECT msg_partition, msg_offset, broker_time, text AS payload
FROM objects
WHERE topic = 'weather_topic'
QUALIFY max(broker_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) >= TIMESTAMPTZ '2025-03-17 06:00:00Z'
