-- uses: records
WITH donors AS (
    SELECT * FROM records
    WHERE topic = 'emergency_topic'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT e.id, e.device_id, e.timestamp, e.type, e.location,
    coalesce(e.severity, d.severity) AS severity,
    coalesce(e.status, d.status) AS status,
    coalesce(e.description, d.description) AS description,
    (e.severity IS NULL AND d.severity IS NOT NULL) OR (e.status IS NULL AND d.status IS NOT NULL)
        OR (e.description IS NULL AND d.description IS NOT NULL) AS repaired
FROM emergency_data e LEFT JOIN donors d ON e.id = d.id
