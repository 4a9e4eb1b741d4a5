-- uses: records
-- Every record with its coordinates, which are null unless a valid pair was sent as an array.
WITH pairs AS (
    SELECT *, json_type(doc, '$.location[*]') AS kinds,
        CASE WHEN len(kinds) = 2 AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds)
            THEN (doc -> 'location')::DOUBLE[] END AS pair,
        abs(pair[1]) <= 90 AND abs(pair[2]) <= 180 AS is_valid
    FROM records
)
SELECT * EXCLUDE (kinds, pair, is_valid), if(is_valid, pair[1], NULL) AS latitude,
    if(is_valid, pair[2], NULL) AS longitude
FROM pairs
