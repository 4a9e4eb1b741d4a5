-- uses: records
WITH statuses AS (
    SELECT * REPLACE (lower(trim(type, ' ')) AS type, lower(trim(status, ' ')) AS status)
    FROM records
    WHERE topic = 'emergency_topic' AND device_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT device_id, type, timestamp AS reported_at, severity, description
FROM statuses
WHERE type != '' AND status IN ('active', 'resolved')
QUALIFY status = 'active' AND row_number() OVER (
    PARTITION BY device_id, type ORDER BY timestamp DESC, broker_time DESC, msg_partition DESC, msg_offset DESC
) = 1
