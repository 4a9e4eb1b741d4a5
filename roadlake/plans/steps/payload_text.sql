-- uses: objects
SELECT topic, msg_partition, msg_offset, text AS payload FROM objects
