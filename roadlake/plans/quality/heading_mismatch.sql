-- uses: legs
WITH headings AS (
    SELECT device_id, timestamp, latitude, longitude,
        45 * min(list_position(['north', 'north-east', 'east', 'south-east', 'south', 'south-west', 'west',
            'north-west'],
            lower(trim(direction, ' '))) - 1) AS heading
    FROM vehicle_data JOIN places USING (location)
    GROUP BY ALL
),
moves AS (
    SELECT device_id, radians(longitude - lon0) AS turn,
        degrees(atan2(sin(turn) * cos(radians(latitude)),
            cos(radians(lat0)) * sin(radians(latitude))
                - sin(radians(lat0)) * cos(radians(latitude)) * cos(turn))) AS course,
        abs((course - heading + 900) % 360 - 180) AS error
    FROM legs JOIN headings USING (device_id, timestamp, latitude, longitude)
    WHERE us <= 120e6 AND km >= 0.05 AND heading IS NOT NULL
)
SELECT device_id, count(*) AS moves, count(*) FILTER (error > 45) AS mismatches, avg(error) AS mean_error_deg
FROM moves
GROUP BY ALL
