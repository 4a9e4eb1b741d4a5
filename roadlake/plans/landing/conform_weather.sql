-- uses: records
SELECT id, device_id, timestamp, location, temperature_celsius::FLOAT AS temperature_celsius,
    humidity_percent::FLOAT AS humidity_percent, condition, precipitation_mm::FLOAT AS precipitation_mm,
    coalesce(wind_speed_kph, wind_speed_kmh)::FLOAT AS wind_speed_kph, air_quality_index::FLOAT AS air_quality_index
FROM records
WHERE topic = 'weather_topic'
