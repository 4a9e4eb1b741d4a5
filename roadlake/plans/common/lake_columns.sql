SELECT table_name, column_name, ordinal_position AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT' THEN 'float' WHEN 'INTEGER' THEN 'int'
        ELSE 'timestamp' END AS data_type
FROM information_schema.columns
WHERE table_name IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')
