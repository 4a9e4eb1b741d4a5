SELECT v.device_id, v.timestamp,
    COLUMNS(v.* EXCLUDE (device_id, timestamp)) AS "vehicle_\0",
    COLUMNS(g.* EXCLUDE (device_id, timestamp)) AS "gps_\0",
    COLUMNS(t.* EXCLUDE (device_id, timestamp)) AS "traffic_\0",
    COLUMNS(w.* EXCLUDE (device_id, timestamp)) AS "weather_\0",
    COLUMNS(e.* EXCLUDE (device_id, timestamp)) AS "emergency_\0",
    (g.device_id || t.device_id || w.device_id || e.device_id) IS NOT NULL AS is_complete
FROM (SELECT DISTINCT * FROM vehicle_data) v
LEFT JOIN (SELECT DISTINCT * FROM gps_data) g ON v.device_id = g.device_id AND v.timestamp = g.timestamp
LEFT JOIN (SELECT DISTINCT * FROM traffic_data) t ON v.device_id = t.device_id AND v.timestamp = t.timestamp
LEFT JOIN (SELECT DISTINCT * FROM weather_data) w ON v.device_id = w.device_id AND v.timestamp = w.timestamp
LEFT JOIN (SELECT DISTINCT * FROM emergency_data) e ON v.device_id = e.device_id AND v.timestamp = e.timestamp
