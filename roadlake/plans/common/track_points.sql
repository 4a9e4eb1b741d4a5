-- uses: places
SELECT DISTINCT device_id, timestamp, latitude, longitude
FROM vehicle_data JOIN places USING (location)
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
