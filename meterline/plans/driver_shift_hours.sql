WITH rates AS (SELECT hack_license,
       (CAST(printf('%.2f', CASE WHEN t > 0 THEN CAST(s AS DOUBLE) / (t / 60) ELSE 0.0 END) AS DOUBLE) + 0.0) AS per_minute
FROM (SELECT hack_license, coalesce(sum(total_amount), 0) AS s, sum(trip_time_in_secs) AS t
      FROM taxi_trips GROUP BY hack_license)),
spans AS (
    SELECT hack_license, pickup_datetime AS s, dropoff_datetime AS e,
           max(dropoff_datetime) OVER (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM taxi_trips WHERE dropoff_datetime >= pickup_datetime),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR s > before + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY hack_license ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS shift
    FROM spans),
shifts AS (SELECT hack_license, shift, epoch_us(max(e)) - epoch_us(min(s)) AS us FROM numbered GROUP BY ALL),
duty AS (SELECT hack_license, count(*) AS n, sum(us) / 3600000000.0 AS hours FROM shifts GROUP BY hack_license)
SELECT hack_license, coalesce(n, 0) AS n_shifts, CAST(coalesce(hours, 0) AS DOUBLE) AS duty_hours, per_minute
FROM rates LEFT JOIN duty USING (hack_license)
