SELECT medallion, (CAST(printf('%.2f', CAST(count(*) FILTER (WHERE coalesce(pickup_longitude = 0 AND pickup_latitude = 0 AND dropoff_longitude = 0 AND dropoff_latitude = 0, false)) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100) AS DOUBLE) + 0.0) AS error_pct
FROM taxi_trips GROUP BY medallion
