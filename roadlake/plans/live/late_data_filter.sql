-- uses: records
WITH in_time AS (
    SELECT * FROM records
    WHERE topic = 'vehicle_topic' AND id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY max(epoch_us(timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - epoch_us(timestamp)
        <= 120e6
)
SELECT id, device_id, timestamp, msg_partition, msg_offset
FROM in_time
QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_time, msg_partition, msg_offset) = 1
