SELECT topic, decode(msg_key) AS record_id, count(*) AS copies, count(DISTINCT [msg_value]) AS versions,
    min(broker_time) AS first_time, max(broker_time) AS last_time
FROM topic_messages
WHERE octet_length(msg_key) > 0
GROUP BY topic, msg_key
HAVING count(*) > 1
