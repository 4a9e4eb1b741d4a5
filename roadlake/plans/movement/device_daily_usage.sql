-- uses: legs
WITH days AS (
    SELECT device_id, timezone('UTC', timestamp)::DATE AS event_date, count(*) AS points,
        sum(if(us <= 600e6 AND kph <= 250, km, 0)) AS distance_km,
        sum(if(us <= 600e6 AND kph <= 250, us, 0)) / 3600e6 AS road_hours
    FROM legs
    GROUP BY ALL
)
SELECT *, sum(distance_km) OVER (PARTITION BY device_id ORDER BY event_date) AS total_km FROM days
