-- All landed rows, with their feed and null in the columns that the feed lacks.
SELECT 'vehicle' AS feed, * FROM vehicle_data
UNION ALL BY NAME SELECT 'gps' AS feed, * FROM gps_data
UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM traffic_data
UNION ALL BY NAME SELECT 'weather' AS feed, * FROM weather_data
UNION ALL BY NAME SELECT 'emergency' AS feed, * FROM emergency_data
