SELECT * FROM taxi_trips WHERE (trip_time_in_secs > 0 OR trip_distance > 0)
