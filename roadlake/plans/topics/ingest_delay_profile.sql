-- uses: records
WITH delays AS (
    SELECT topic, make_timestamptz(epoch_us(broker_time) // 3_600_000_000 * 3_600_000_000) AS hour_start,
        epoch_us(broker_time) - epoch_us(timestamp) AS us
    FROM records
    WHERE timestamp IS NOT NULL
)
SELECT topic, hour_start, count(*) AS records, count(*) FILTER (us > 120e6) AS late_records,
    list(us ORDER BY us)[(50 * count(*) + 99) // 100] AS p50_us,
    list(us ORDER BY us)[(95 * count(*) + 99) // 100] AS p95_us,
    max(us) AS max_us
FROM delays
GROUP BY topic, hour_start
