SELECT medallion, count(*) AS n_trips, count(*) FILTER (WHERE coalesce(pickup_longitude = 0 AND pickup_latitude = 0 AND dropoff_longitude = 0 AND dropoff_latitude = 0, false)) AS n_gps_errors,
       (CAST(printf('%.2f', CAST(count(*) FILTER (WHERE coalesce(pickup_longitude = 0 AND pickup_latitude = 0 AND dropoff_longitude = 0 AND dropoff_latitude = 0, false)) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100) AS DOUBLE) + 0.0) AS error_pct,
       count(DISTINCT hack_license) AS n_drivers,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue,
       coalesce(sum(trip_time_in_secs), 0.0) AS secs
FROM taxi_trips GROUP BY medallion
