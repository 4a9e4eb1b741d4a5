-- Every distinct tick with its plan, whether it is a valid fix with a destination, and whether it has arrived.
SELECT t.*, j.device_id AS journey_device, j.start_time, r.*,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL AS is_usable,
    is_usable AND (latitude - dest_lat) * sign(dest_lat - origin_lat) >= 0
        AND (longitude - dest_lon) * sign(dest_lon - origin_lon) >= 0 AS has_arrived
FROM (SELECT DISTINCT * FROM ticks) t
LEFT JOIN journeys j ON t.journey_id = j.journey_id
LEFT JOIN routes r ON j.route_id = r.route_id
