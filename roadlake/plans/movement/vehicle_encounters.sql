-- uses: close_points
SELECT device_a, device_b, count(*) AS encounters, min(time_a) AS first_time, max(time_a) AS last_time,
    min(km) AS min_km
FROM close_points
GROUP BY ALL
