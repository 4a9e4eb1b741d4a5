-- uses: track_points
-- Every point with the one before it, the way between the two, and its trip.
WITH pairs AS (
    SELECT *, lag(timestamp) OVER track AS previous_time, lag(latitude) OVER track AS lat0,
        lag(longitude) OVER track AS lon0
    FROM track_points
    WINDOW track AS (PARTITION BY device_id ORDER BY timestamp, latitude, longitude)
)
SELECT *,
    epoch_us(timestamp) - epoch_us(previous_time) AS us,
    2 * 6371 * asin(sqrt(sin(radians(latitude - lat0) / 2) ^ 2
        + cos(radians(lat0)) * cos(radians(latitude)) * sin(radians(longitude - lon0) / 2) ^ 2)) AS km,
    km / (nullif(us, 0) / 3600e6) AS kph,
    count(*) FILTER (us IS NULL OR us > 600e6)
        OVER (PARTITION BY device_id ORDER BY timestamp, latitude, longitude)::INTEGER AS trip_no
FROM pairs
