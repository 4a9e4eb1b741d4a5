-- uses: track_points
WITH observations AS (
    SELECT * FROM weather_data JOIN places USING (location) WHERE temperature_celsius BETWEEN -60 AND 60
)
SELECT p.*, o.timestamp AS observed_at, o.temperature_celsius, o.condition
FROM track_points p
LEFT JOIN observations o
    ON floor(p.latitude * 10) = floor(o.latitude * 10) AND floor(p.longitude * 10) = floor(o.longitude * 10)
    AND o.timestamp <= p.timestamp AND epoch_us(o.timestamp) >= epoch_us(p.timestamp) - 3_600_000_000
QUALIFY row_number() OVER (
    PARTITION BY p.device_id, p.timestamp, p.latitude, p.longitude
    ORDER BY o.timestamp DESC, o.temperature_celsius DESC, o.condition DESC
) = 1
