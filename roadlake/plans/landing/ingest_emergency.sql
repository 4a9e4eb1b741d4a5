-- uses: records
SELECT id, device_id, timestamp, type, location, severity_number AS severity
FROM records WHERE topic = 'emergency_topic'
