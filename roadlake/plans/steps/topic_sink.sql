SELECT * REPLACE (if(isfinite(speed), speed, NULL) AS speed) FROM gps_data WHERE id IS NOT NULL
