-- uses: records, lake_rows
WITH sent AS (
    SELECT feed, id, count(*) AS topic_copies
    FROM records
    WHERE id IS NOT NULL
        AND topic IN ('vehicle_topic', 'gps_topic', 'traffic_topic', 'weather_topic', 'emergency_topic')
    GROUP BY ALL
)
SELECT sent.*, coalesce(copies, 0) AS lake_copies,
    CASE lake_copies WHEN 0 THEN 'missing' WHEN 1 THEN 'landed' ELSE 'repeated' END AS state
FROM sent LEFT JOIN (SELECT feed, id, count(*) AS copies FROM lake_rows GROUP BY ALL) USING (feed, id)
