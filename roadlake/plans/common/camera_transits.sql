WITH sightings AS (
    SELECT DISTINCT device_id, epoch_us(timestamp) AS us, camera_id
    FROM traffic_data
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND camera_id IS NOT NULL
),
marked AS (
    SELECT *, camera_id = lag(camera_id) OVER w AND us - lag(us) OVER w <= 600e6 AS continues
    FROM sightings
    WINDOW w AS (PARTITION BY device_id ORDER BY us, camera_id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY us, camera_id) AS pass
    FROM marked
),
passes AS (SELECT device_id, pass, camera_id, min(us) AS started, max(us) AS ended FROM numbered GROUP BY ALL)
SELECT a.camera_id AS from_camera, b.camera_id AS to_camera, count(*) AS transits,
    count(DISTINCT a.device_id) AS devices, list_sort(list((b.started - a.started) // 1_000_000)) AS seconds
FROM passes a JOIN passes b ON a.device_id = b.device_id AND b.pass = a.pass + 1
WHERE b.started - a.ended <= 600e6
GROUP BY ALL
