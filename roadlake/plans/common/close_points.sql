-- uses: track_points
SELECT a.device_id AS device_a, b.device_id AS device_b, a.timestamp AS time_a, b.timestamp AS time_b,
    2 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)) AS km
FROM track_points a
JOIN track_points b
    ON epoch_us(b.timestamp) BETWEEN epoch_us(a.timestamp) - 30_000_000 AND epoch_us(a.timestamp) + 30_000_000
WHERE CASE WHEN a.device_id < b.device_id THEN km <= 0.25 END
