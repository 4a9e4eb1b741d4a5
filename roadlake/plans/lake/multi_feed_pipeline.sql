-- uses: lake_columns, records
WITH landed AS (
    SELECT feed || '_data' AS table_name, id, device_id, timestamp, location, direction, make, model, year, fuel_type,
        vehicle_type, camera_id, snapshot, condition, type, severity, status, description,
        COLUMNS(['speed', 'temperature_celsius', 'humidity_percent', 'precipitation_mm', 'air_quality_index'])::FLOAT
            + 0::FLOAT AS "\0",
        coalesce(wind_speed_kph, wind_speed_kmh)::FLOAT + 0::FLOAT AS wind_speed_kph
    FROM records
),
texts AS (SELECT COLUMNS(*)::VARCHAR AS "\0" FROM landed),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))))
SELECT table_name, column_name, count(cells.table_name) AS total_rows, total_rows - count(cell) AS null_rows,
    count(DISTINCT cell) AS distinct_values, max(length(cell)) FILTER (data_type = 'string')::INTEGER AS max_length
FROM lake_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
