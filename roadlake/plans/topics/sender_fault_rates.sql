-- uses: records
WITH judged AS (SELECT *, id IS NULL OR device_id IS NULL OR (doc ->> 'timestamp') IS NULL AS is_faulty FROM records)
SELECT sender, count(*) AS messages, count(*) FILTER (doc IS NULL) AS unreadable,
    count(doc) FILTER (is_faulty) AS incomplete, avg(is_faulty::INTEGER) AS fault_share,
    max(broker_time) FILTER (is_faulty) AS last_fault_time
FROM judged
GROUP BY sender
