WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY captured_at, frame_id)
        - row_number() OVER (PARTITION BY camera_id, primary_image ORDER BY captured_at, frame_id) AS run
    FROM camera_frames
    WHERE camera_id IS NOT NULL AND captured_at IS NOT NULL AND octet_length(primary_image) > 0
)
SELECT camera_id, first(frame_id ORDER BY captured_at, frame_id) AS first_frame_id, min(captured_at) AS started_at,
    max(captured_at) AS ended_at, count(*) AS frames, sha256(primary_image) AS sha256
FROM numbered
GROUP BY camera_id, primary_image, run
HAVING count(*) >= 3
