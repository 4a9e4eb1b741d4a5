-- uses: objects, lake_columns
WITH keys AS (SELECT topic, broker_time, doc, unnest(list_distinct(json_keys(doc))) AS field FROM objects),
typed AS (SELECT *, json_type(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind FROM keys)
SELECT topic, field,
    CASE WHEN kind LIKE '%BIGINT' THEN 'integer' WHEN kind = 'DOUBLE' THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen, data_type AS stored_type
FROM typed LEFT JOIN lake_columns ON replace(table_name, '_data', '_topic') = topic AND column_name = field
GROUP BY ALL
