WITH speeds AS (
    SELECT medallion,
           coalesce(trip_time_in_secs > 0 AND trip_distance IS NOT NULL, false) AS timed,
           trip_distance / (trip_time_in_secs / 3600.0) AS mph
    FROM taxi_trips)
SELECT medallion, count(*) AS n_trips,
       count(*) FILTER (WHERE timed) AS n_timed,
       count(*) FILTER (WHERE timed AND mph > 100.0) AS n_too_fast,
       CASE WHEN count(*) FILTER (WHERE timed) > 0
            THEN (CAST(printf('%.2f', CAST(count(*) FILTER (WHERE timed AND mph > 100.0) AS DOUBLE)
                                      / CAST(count(*) FILTER (WHERE timed) AS DOUBLE) * 100) AS DOUBLE) + 0.0) END AS too_fast_pct,
       max(CASE WHEN timed THEN mph END) AS max_mph
FROM speeds GROUP BY medallion
