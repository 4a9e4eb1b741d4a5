WITH profiles AS (
    SELECT device_id, timestamp,
        min(struct_pack(make, model, year, fuel_type := lower(trim(fuel_type, ' ')))) AS profile
    FROM vehicle_data
    WHERE COLUMNS(['device_id', 'timestamp', 'make', 'model', 'year']) IS NOT NULL AND trim(fuel_type, ' ') != ''
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY device_id, profile ORDER BY timestamp) AS run
    FROM profiles
),
periods AS (SELECT device_id, profile, run, min(timestamp) AS valid_from, count(*) AS ticks FROM numbered GROUP BY ALL)
SELECT device_id, valid_from, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to,
    profile.*, ticks
FROM periods
