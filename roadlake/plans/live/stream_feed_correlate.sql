-- uses: timely_records
SELECT device_id, timestamp, v.id AS vehicle_id, g.id AS gps_id, w.id AS weather_id,
    v.speed::FLOAT AS vehicle_speed, g.speed::FLOAT AS gps_speed, w.condition AS weather_condition
FROM (SELECT * FROM timely_records WHERE topic = 'vehicle_topic') v
LEFT JOIN (SELECT * FROM timely_records WHERE topic = 'gps_topic') g USING (device_id, timestamp)
LEFT JOIN (SELECT * FROM timely_records WHERE topic = 'weather_topic') w USING (device_id, timestamp)
