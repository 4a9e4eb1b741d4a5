-- uses: verdicts
WITH opened AS (
    SELECT feed, broker_time, msg_partition, msg_offset, verdict,
        map(list_transform(json_keys(doc), lambda key: lower(key)), doc ->> '$.*') AS sent
    FROM verdicts
    WHERE verdict IN ('type_mismatch', 'missing_key')
),
typed AS (
    SELECT *, sent['id'] AS id, sent['device_id'] AS device_id, TRY_CAST(sent['year'] AS DOUBLE) AS year_number,
        TRY_CAST(regexp_replace(sent['timestamp'], '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AS timestamp
    FROM opened
    WHERE regexp_matches(sent['timestamp'], '^\d{4}-\d\d-\d\dT\d\d:\d\d')
)
SELECT feed, id, device_id, timestamp, verdict,
    if(feed IN ('vehicle', 'gps'), TRY_CAST(sent['speed'] AS FLOAT), NULL) AS speed,
    if(feed = 'vehicle' AND year_number % 1 = 0, TRY_CAST(year_number AS INTEGER), NULL) AS year,
    if(feed = 'weather', TRY_CAST(coalesce(sent['wind_speed_kph'], sent['wind_speed_kmh']) AS FLOAT), NULL)
        AS wind_speed_kph,
    MAP {'low': 1, 'medium': 2, 'high': 3, '1': 1, '2': 2, '3': 3}
        [if(feed = 'emergency', lower(trim(sent['severity'], ' ')), NULL)] AS severity
FROM typed
ANTI JOIN (FROM verdicts WHERE verdict = 'valid') USING (feed, id)
WHERE id IS NOT NULL AND device_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY broker_time, msg_partition, msg_offset) = 1
