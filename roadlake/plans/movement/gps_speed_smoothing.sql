-- uses: gps_readings
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS dt
    FROM gps_readings
    WINDOW w AS (PARTITION BY device_id ORDER BY timestamp)
),
filtered AS (
    SELECT device_id, n, speed AS x, 4::DOUBLE AS p FROM numbered WHERE dt IS NULL OR dt > 600
    UNION ALL
    SELECT r.device_id, r.n,
        x + (p + 0.1 * dt) / (p + 0.1 * dt + 4) * (speed - x),
        (1 - (p + 0.1 * dt) / (p + 0.1 * dt + 4)) * (p + 0.1 * dt)
    FROM filtered f JOIN numbered r ON r.device_id = f.device_id AND r.n = f.n + 1
    WHERE dt <= 600
)
SELECT device_id, timestamp, speed, x AS smoothed_speed, p AS variance FROM numbered JOIN filtered USING (device_id, n)
