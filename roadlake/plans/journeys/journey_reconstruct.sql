-- uses: reckoned_steps
SELECT journey_id, step_no, device_id, timestamp, latitude, longitude
FROM reckoned_steps
WHERE start_time IS NOT NULL AND origin_lat IS NOT NULL
QUALIFY bool_or((latitude - dest_lat) * sign(dest_lat - origin_lat) >= 0
    AND (longitude - dest_lon) * sign(dest_lon - origin_lon) >= 0)
        OVER (PARTITION BY journey_id ORDER BY step_no) IS NOT TRUE
