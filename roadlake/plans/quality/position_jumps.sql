-- uses: legs
SELECT device_id, timestamp, latitude, longitude, previous_time, km AS distance_km, kph AS implied_kph
FROM legs
WHERE km > 0.1 AND (us = 0 OR kph > 250)
