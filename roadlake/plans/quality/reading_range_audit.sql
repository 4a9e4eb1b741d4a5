-- uses: lake_rows
WITH ranges(field, low, high) AS (
    VALUES ('speed', 0, 250), ('temperature_celsius', -60, 60), ('humidity_percent', 0, 100),
        ('precipitation_mm', 0, 500), ('wind_speed_kph', 0, 500), ('air_quality_index', 0, 500)
),
measured AS (
    UNPIVOT lake_rows
    ON speed, temperature_celsius, humidity_percent, precipitation_mm, wind_speed_kph, air_quality_index
    INTO NAME field VALUE amount
)
SELECT feed, id, device_id, timestamp, field, if(isfinite(amount), amount, NULL) AS reading,
    CASE WHEN NOT isfinite(amount) THEN 'not_finite' WHEN amount < low THEN 'too_low' ELSE 'too_high' END AS problem
FROM measured JOIN ranges USING (field)
WHERE amount NOT BETWEEN low AND high
