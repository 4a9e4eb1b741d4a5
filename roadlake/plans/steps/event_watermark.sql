SELECT * FROM gps_data
