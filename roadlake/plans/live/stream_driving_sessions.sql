-- uses: timely_records
WITH gaps AS (
    SELECT device_id, timestamp, CASE WHEN speed BETWEEN 0 AND 250 THEN speed END AS speed,
        epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp)) AS us
    FROM timely_records
    WHERE topic = 'gps_topic'
),
numbered AS (
    SELECT *, count(*) FILTER (us > 600e6) OVER (PARTITION BY device_id ORDER BY timestamp) AS session_no FROM gaps
)
SELECT device_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS records,
    avg(speed) AS mean_speed, max(speed) AS max_speed
FROM numbered
GROUP BY device_id, session_no
