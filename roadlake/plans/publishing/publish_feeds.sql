-- uses: planned_ticks, record_ids
WITH published AS (
    SELECT *
    FROM planned_ticks
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY bool_or(has_arrived) OVER (PARTITION BY journey_id ORDER BY timestamp, tick_id) IS NOT TRUE
)
SELECT feed || '_topic' AS topic, id AS msg_key, device_id, timestamp,
    if(feed = 'gps', NULL, latitude) AS latitude,
    if(feed = 'gps', NULL, longitude) AS longitude,
    if(feed = 'traffic', 'https://frames.s3.zone-1.example/traffic_' || frame_id || '.jpg', NULL) AS snapshot
FROM published
JOIN record_ids USING (tick_id)
LEFT JOIN (SELECT tick_id, min(frame_id) AS frame_id FROM camera_frames GROUP BY ALL) USING (tick_id)
