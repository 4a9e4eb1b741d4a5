-- uses: speed_readings, gps_readings
SELECT device_id, count(*) AS pairs, avg(v.speed) AS mean_vehicle_kph, avg(g.speed) AS mean_gps_kph,
    avg(abs(v.speed - g.speed)) AS mean_abs_diff, max(abs(v.speed - g.speed)) AS max_abs_diff,
    CASE WHEN count(DISTINCT v.speed) > 1 AND count(DISTINCT g.speed) > 1 THEN corr(v.speed, g.speed) END AS correlation
FROM speed_readings v JOIN gps_readings g USING (device_id, timestamp)
GROUP BY ALL
