-- uses: camera_transits
SELECT from_camera, to_camera, transits, devices, seconds[1] AS min_s,
    seconds[(50 * transits + 99) // 100] AS p50_s, seconds[(90 * transits + 99) // 100] AS p90_s
FROM camera_transits
