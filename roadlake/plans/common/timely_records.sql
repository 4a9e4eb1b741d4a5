-- uses: placed_records
-- Per topic and id, the first complete record that is within two minutes of its broker time.
SELECT *, floor(latitude * 10)::INTEGER AS lat_cell, floor(longitude * 10)::INTEGER AS lon_cell
FROM placed_records
WHERE id IS NOT NULL AND device_id IS NOT NULL AND abs(epoch_us(broker_time) - epoch_us(timestamp)) <= 120e6
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY broker_time, msg_partition, msg_offset) = 1
