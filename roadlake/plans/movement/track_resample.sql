-- uses: legs
WITH minutes AS (
    SELECT *, epoch_us(previous_time) AS start,
        60_000_000 * unnest(generate_series(start // 60_000_000 - 1, start // 60_000_000 + 10)) AS instant
    FROM legs
    WHERE us <= 600e6
)
SELECT device_id, make_timestamptz(instant) AS grid_time,
    lat0 + (latitude - lat0) * (instant - start) / us AS latitude,
    lon0 + (longitude - lon0) * (instant - start) / us AS longitude
FROM minutes
WHERE start <= instant AND instant < start + us
