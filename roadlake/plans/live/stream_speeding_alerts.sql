-- uses: timely_records
WITH marked AS (
    SELECT *, lag(speed) OVER w > 80 AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 120e6 AS continues
    FROM timely_records
    WHERE topic = 'vehicle_topic' AND speed BETWEEN 0 AND 250
    WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY timestamp, id) AS run
    FROM marked
    WHERE speed > 80
)
SELECT device_id, first(id ORDER BY timestamp, id) AS first_id, min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS records, max(speed) AS max_speed
FROM numbered
GROUP BY device_id, run
HAVING count(*) >= 3
