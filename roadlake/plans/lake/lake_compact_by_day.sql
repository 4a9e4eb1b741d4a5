-- uses: lake_rows
WITH copies AS (
    SELECT *, concat(*COLUMNS(* EXCLUDE (feed))) AS content, count(*) AS copies FROM lake_rows GROUP BY ALL
),
judged AS (
    SELECT feed, timestamp, copies,
        content = '' AND coalesce(id, device_id, location, direction, make, model, fuel_type, vehicle_type, camera_id,
            snapshot, condition, type, status, description) IS NULL AS is_empty
    FROM copies
)
SELECT feed, timezone('UTC', timestamp)::DATE AS event_date,
    sum(copies)::BIGINT AS rows_before,
    sum(if(is_empty, copies, 0))::BIGINT AS empty_rows,
    sum(if(is_empty, 0, copies - 1))::BIGINT AS repeated_rows,
    count(*) FILTER (NOT is_empty) AS rows_after
FROM judged
GROUP BY ALL
