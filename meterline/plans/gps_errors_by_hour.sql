SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n_errors
FROM taxi_trips WHERE (trip_time_in_secs > 0 OR trip_distance > 0) AND coalesce(pickup_longitude = 0 AND pickup_latitude = 0 AND dropoff_longitude = 0 AND dropoff_latitude = 0, false) AND pickup_datetime IS NOT NULL
GROUP BY 1
