-- uses: objects
-- Every message with each known key in its type, or null.
WITH texts AS (
    SELECT *,
        doc ->> 'timestamp' AS time_text,
        '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?' AS local_time,
        ['BIGINT', 'UBIGINT'] AS integers,
        ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers
    FROM objects
)
SELECT topic, replace(topic, '_topic', '') AS feed, msg_partition, msg_offset, broker_time, sender, doc,
    doc ->> 'id' AS id,
    doc ->> 'device_id' AS device_id,
    TRY_CAST(CASE
        WHEN regexp_full_match(time_text, local_time) THEN time_text || 'Z'
        WHEN regexp_full_match(time_text, local_time || '(Z|[+-]\d\d(:?\d\d)?)') THEN time_text
    END AS TIMESTAMPTZ) AS timestamp,
    doc ->> 'location' AS location,
    doc ->> 'direction' AS direction,
    doc ->> 'make' AS make,
    doc ->> 'model' AS model,
    doc ->> 'fuel_type' AS fuel_type,
    doc ->> 'vehicle_type' AS vehicle_type,
    doc ->> 'camera_id' AS camera_id,
    doc ->> 'snapshot' AS snapshot,
    doc ->> 'condition' AS condition,
    doc ->> 'type' AS type,
    doc ->> 'status' AS status,
    doc ->> 'description' AS description,
    CASE WHEN json_type(doc, 'year') IN integers THEN TRY_CAST(doc ->> 'year' AS INTEGER) END AS year,
    CASE WHEN json_type(doc, 'severity') IN integers
        THEN TRY_CAST(doc ->> 'severity' AS INTEGER) END AS severity_number,
    CASE WHEN severity_number BETWEEN 1 AND 3 THEN severity_number
        ELSE list_position(['low', 'medium', 'high'], lower(trim(doc ->> 'severity', ' '))) END AS severity,
    CASE WHEN json_type(doc, 'speed') IN numbers THEN (doc ->> 'speed')::DOUBLE END AS speed,
    CASE WHEN json_type(doc, 'temperature_celsius') IN numbers
        THEN (doc ->> 'temperature_celsius')::DOUBLE END AS temperature_celsius,
    CASE WHEN json_type(doc, 'humidity_percent') IN numbers
        THEN (doc ->> 'humidity_percent')::DOUBLE END AS humidity_percent,
    CASE WHEN json_type(doc, 'precipitation_mm') IN numbers
        THEN (doc ->> 'precipitation_mm')::DOUBLE END AS precipitation_mm,
    CASE WHEN json_type(doc, 'wind_speed_kph') IN numbers THEN (doc ->> 'wind_speed_kph')::DOUBLE END AS wind_speed_kph,
    CASE WHEN json_type(doc, 'wind_speed_kmh') IN numbers THEN (doc ->> 'wind_speed_kmh')::DOUBLE END AS wind_speed_kmh,
    CASE WHEN json_type(doc, 'air_quality_index') IN numbers
        THEN (doc ->> 'air_quality_index')::DOUBLE END AS air_quality_index
FROM texts
