SELECT e.*, t.timestamp AS snapshot_time, t.camera_id, t.snapshot
FROM (
    SELECT DISTINCT id, device_id, timestamp
    FROM emergency_data WHERE COLUMNS(['id', 'device_id', 'timestamp']) IS NOT NULL
) e
LEFT JOIN traffic_data t
    ON e.device_id = t.device_id AND ends_with(t.snapshot, '.jpg')
    AND epoch_us(t.timestamp) BETWEEN epoch_us(e.timestamp) - 120_000_000 AND epoch_us(e.timestamp) + 120_000_000
QUALIFY row_number() OVER (
    PARTITION BY e.id, e.device_id, e.timestamp
    ORDER BY abs(epoch_us(t.timestamp) - epoch_us(e.timestamp)), t.timestamp, t.snapshot, t.camera_id
) = 1
