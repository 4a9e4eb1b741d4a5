WITH mentions AS (
    SELECT name[9:-5] AS frame_id, count(*) AS mentions
    FROM (SELECT split_part(snapshot, '/', -1) AS name FROM traffic_data WHERE contains(snapshot, '/'))
    WHERE starts_with(name, 'traffic_') AND ends_with(name, '.jpg') AND length(name) > 12
    GROUP BY ALL
)
SELECT coalesce(m.frame_id, f.frame_id) AS frame_id, coalesce(m.mentions, 0) AS records,
    CASE WHEN f.frame_id IS NULL THEN 'dangling' WHEN m.frame_id IS NOT NULL THEN 'linked'
        WHEN f.tick_id IS NOT NULL THEN 'pending' ELSE 'orphan' END AS state
FROM mentions m FULL JOIN camera_frames f ON m.frame_id = f.frame_id
