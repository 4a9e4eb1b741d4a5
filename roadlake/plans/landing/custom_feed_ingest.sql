-- uses: records
SELECT id, device_id, timestamp,
    CASE WHEN json_type(doc, 'pressure_kpa') = 'ARRAY'
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.pressure_kpa[*]'))
        THEN (doc -> 'pressure_kpa')::DOUBLE[] END AS pressure_kpa,
    CASE WHEN json_type(doc, 'alarm') = 'BOOLEAN' THEN (doc ->> 'alarm')::BOOLEAN END AS alarm
FROM records
WHERE topic = 'tyre_topic'
