SELECT frame_id,
    CASE WHEN primary_image IS NOT NULL THEN 'primary' WHEN secondary_image IS NOT NULL THEN 'secondary'
        ELSE 'placeholder' END AS source,
    'traffic_' || frame_id || '.jpg' AS object_name,
    'https://frames.s3.zone-1.example/' || object_name AS snapshot,
    octet_length(coalesce(primary_image, secondary_image)) AS size_bytes,
    sha256(coalesce(primary_image, secondary_image)) AS sha256
FROM camera_frames
