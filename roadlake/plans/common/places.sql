-- The valid location texts of the lake, with their coordinates.
WITH texts AS (
    SELECT location FROM vehicle_data UNION SELECT location FROM traffic_data
    UNION SELECT location FROM weather_data UNION SELECT location FROM emergency_data
),
pairs AS (
    SELECT location, CASE WHEN json_valid(location) THEN json_type(location, '$[*]') END AS kinds,
        CASE WHEN len(kinds) = 2 AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds)
            THEN location::JSON::DOUBLE[] END AS pair
    FROM texts
)
SELECT location, pair[1] AS latitude, pair[2] AS longitude FROM pairs WHERE abs(pair[1]) <= 90 AND abs(pair[2]) <= 180
