-- uses: records
SELECT topic, msg_partition, msg_offset, id, device_id, timestamp FROM records
