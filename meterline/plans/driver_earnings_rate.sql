SELECT hack_license,
       (CAST(printf('%.2f', CASE WHEN t > 0 THEN CAST(s AS DOUBLE) / (t / 60) ELSE 0.0 END) AS DOUBLE) + 0.0) AS per_minute
FROM (SELECT hack_license, coalesce(sum(total_amount), 0) AS s, sum(trip_time_in_secs) AS t
      FROM taxi_trips GROUP BY hack_license)
