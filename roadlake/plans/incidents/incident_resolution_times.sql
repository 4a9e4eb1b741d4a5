WITH statuses AS (
    SELECT DISTINCT device_id, lower(trim(type, ' ')) AS type, timestamp, lower(trim(status, ' ')) AS status
    FROM emergency_data
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND trim(type, ' ') != ''
),
closings AS (
    SELECT *, min(timestamp) FILTER (status = 'resolved')
        OVER (PARTITION BY device_id, type ORDER BY timestamp DESC) AS resolved_at
    FROM statuses
)
SELECT device_id, type, min(timestamp) AS opened_at, resolved_at, count(*) AS active_reports,
    (epoch_us(resolved_at) - epoch_us(opened_at)) // 1_000_000 AS duration_s
FROM closings
WHERE status = 'active'
GROUP BY device_id, type, resolved_at
