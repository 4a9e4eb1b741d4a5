-- uses: incident_reports, track_points
WITH near AS (
    SELECT r.*, p.device_id AS other, p.timestamp AS seen,
        2 * 6371 * asin(sqrt(sin(radians(p.latitude - r.latitude) / 2) ^ 2
            + cos(radians(r.latitude)) * cos(radians(p.latitude))
                * sin(radians(p.longitude - r.longitude) / 2) ^ 2)) AS km
    FROM incident_reports r
    JOIN track_points p ON epoch_us(p.timestamp) BETWEEN epoch_us(r.timestamp) AND epoch_us(r.timestamp) + 300_000_000
    WHERE p.device_id != r.device_id AND km <= 0.5
)
SELECT r.*, count(DISTINCT other) AS vehicles, min(seen) AS first_seen, min(km) AS nearest_km
FROM incident_reports r LEFT JOIN near USING (device_id, timestamp, type, latitude, longitude)
GROUP BY ALL
