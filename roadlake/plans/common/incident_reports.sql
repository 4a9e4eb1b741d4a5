-- uses: places
SELECT DISTINCT device_id, timestamp, lower(trim(type, ' ')) AS type, latitude, longitude
FROM emergency_data JOIN places USING (location)
WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND trim(type, ' ') != ''
