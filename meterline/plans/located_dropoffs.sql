SELECT medallion, dropoff_datetime, dropoff_longitude, dropoff_latitude FROM taxi_trips WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
