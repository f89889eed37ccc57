SELECT medallion, hack_license, pickup_datetime, trip_time_in_secs, trip_distance, coalesce(pickup_longitude = 0 AND pickup_latitude = 0 AND dropoff_longitude = 0 AND dropoff_latitude = 0, false) AS is_gps_error
FROM taxi_trips
