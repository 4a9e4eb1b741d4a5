-- uses: speed_readings
WITH marked AS (
    SELECT *, lag(speed) OVER w < 1 AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) <= 600e6 AS continues
    FROM speed_readings
    WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY timestamp) AS run
    FROM marked
    WHERE speed < 1
)
SELECT device_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1_000_000 AS duration_s, count(*) AS readings
FROM numbered
GROUP BY device_id, run
HAVING duration_s >= 120
