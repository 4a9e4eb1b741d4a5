-- uses: records
WITH lags AS (
    SELECT topic, unnest([30, 120, 600, 3600, 86400]) AS delay_s,
        max(epoch_us(timestamp)) OVER earlier - epoch_us(timestamp) AS us
    FROM records
    WHERE timestamp IS NOT NULL
    WINDOW earlier AS (PARTITION BY topic, msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, delay_s, count(*) AS records, count(*) FILTER (us > delay_s * 1e6) AS late_records,
    late_records / count(*) AS late_share
FROM lags
GROUP BY topic, delay_s
