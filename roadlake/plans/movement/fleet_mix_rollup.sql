WITH labelled AS (
    SELECT device_id,
        coalesce(nullif(lower(trim(COLUMNS(['fuel_type', 'make', 'model']), ' ')), ''), 'unknown') AS "\0",
        CASE WHEN speed BETWEEN 0 AND 250 THEN speed::DOUBLE END AS speed
    FROM (SELECT DISTINCT * FROM vehicle_data WHERE device_id IS NOT NULL)
)
SELECT (3 - bit_count(grouping(fuel_type, make, model)))::INTEGER AS depth, fuel_type, make, model, count(*) AS records,
    count(DISTINCT device_id) AS devices, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM labelled
GROUP BY ROLLUP (fuel_type, make, model)
HAVING count(*) > 0
