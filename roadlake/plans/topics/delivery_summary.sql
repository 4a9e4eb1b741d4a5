SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
    min(broker_time) AS first_time, max(broker_time) AS last_time
FROM topic_messages
GROUP BY ALL
