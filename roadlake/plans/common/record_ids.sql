-- The id of each tick's record on each feed: a version 3 UUID of feed and tick.
SELECT tick_id, feed,
    concat(hash[1:8], '-', hash[9:12], '-3', hash[14:16], '-8', hash[18:20], '-', hash[21:32]) AS id
FROM (
    SELECT *, md5(feed || ':' || tick_id) AS hash
    FROM (SELECT DISTINCT tick_id, unnest(['vehicle', 'gps', 'traffic', 'weather', 'emergency']) AS feed FROM ticks)
)
