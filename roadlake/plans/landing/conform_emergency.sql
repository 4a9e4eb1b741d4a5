-- uses: records
SELECT id, device_id, timestamp, type, location, severity, status, description
FROM records WHERE topic = 'emergency_topic'
