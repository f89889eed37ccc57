SELECT (CAST((CAST(round(CAST(CAST(pickup_longitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR) || '_' || CAST((CAST(round(CAST(CAST(pickup_latitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR)) AS from_cell,
       (CAST((CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR) || '_' || CAST((CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR)) AS to_cell,
       count(*) AS n_trips, median(trip_time_in_secs) FILTER (trip_time_in_secs > 0) AS median_secs,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM taxi_trips WHERE pickup_longitude <> 0 AND pickup_latitude <> 0 AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
GROUP BY 1, 2
