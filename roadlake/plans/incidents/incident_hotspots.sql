-- uses: incident_reports
WITH blocks AS (
    SELECT type, floor(latitude * 100)::INTEGER AS lat_cell, floor(longitude * 100)::INTEGER AS lon_cell,
        count(*) AS reports, count(DISTINCT device_id) AS devices,
        count(DISTINCT timezone('UTC', timestamp)::DATE) AS days
    FROM incident_reports
    GROUP BY ALL
)
SELECT type, row_number() OVER (PARTITION BY type ORDER BY reports DESC, lat_cell, lon_cell)::INTEGER AS place,
    * EXCLUDE (type)
FROM blocks
QUALIFY place <= 20
