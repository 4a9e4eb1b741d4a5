-- uses: legs
SELECT device_id, trip_no, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS points,
    sum(if(us <= 600e6, km, 0)) AS distance_km
FROM legs
GROUP BY ALL
