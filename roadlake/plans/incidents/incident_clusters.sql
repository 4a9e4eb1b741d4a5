-- uses: incident_reports
WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM incident_reports),
links AS MATERIALIZED (
    SELECT a.n AS one, b.n AS other
    FROM numbered a JOIN numbered b ON a.type = b.type AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 600e6
    WHERE 2 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)) <= 0.5
),
reached(n, member) AS (SELECT n, n FROM numbered UNION SELECT n, other FROM reached JOIN links ON member = one)
SELECT type, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS reports,
    count(DISTINCT device_id) AS devices, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM numbered JOIN (SELECT n, min(member) AS cluster FROM reached GROUP BY n) USING (n)
GROUP BY type, cluster
