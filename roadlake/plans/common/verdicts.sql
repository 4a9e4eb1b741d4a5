-- uses: records
-- The records of the five feeds, each with its verdict and original bytes.
WITH wire(feed, strings, numbers, others) AS (
    VALUES
        ('vehicle', ['direction', 'make', 'model', 'fuel_type'], ['speed'], ['location', 'year']),
        ('gps', ['direction', 'vehicle_type'], ['speed'], []),
        ('traffic', ['camera_id', 'snapshot'], [], ['location']),
        ('weather', ['condition'], ['temperature_celsius', 'humidity_percent', 'precipitation_mm',
            'wind_speed_kph', 'wind_speed_kmh', 'air_quality_index'], ['location']),
        ('emergency', ['type', 'status', 'description'], [], ['location', 'severity'])
),
mistyped AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, true AS is_mistyped
    FROM records r JOIN wire USING (feed), json_each(r.doc) e
    WHERE e.type != 'NULL' AND CASE
        WHEN e.key = 'timestamp' THEN r.timestamp IS NULL
        WHEN e.key IN ('id', 'device_id') OR e.key IN strings THEN e.type != 'VARCHAR'
        WHEN e.key IN numbers THEN e.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN e.key NOT IN others THEN false
        WHEN e.key = 'year' THEN r.year IS NULL
        WHEN e.key = 'severity' THEN e.type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        ELSE e.type != 'ARRAY' OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(e.value, '$[*]'))
    END
)
SELECT records.*, msg_value,
    CASE
        WHEN msg_value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN records.doc IS NULL THEN 'malformed'
        WHEN is_mistyped THEN 'type_mismatch'
        WHEN id IS NULL OR device_id IS NULL OR timestamp IS NULL THEN 'missing_key'
        ELSE 'valid'
    END AS verdict
FROM records
JOIN wire USING (feed)
JOIN objects USING (topic, msg_partition, msg_offset)
LEFT JOIN mistyped USING (topic, msg_partition, msg_offset)
