WITH ended AS (
    SELECT row_number() OVER () AS id, * FROM taxi_trips
    WHERE dropoff_longitude <> 0 AND dropoff_latitude <> 0 AND dropoff_datetime >= pickup_datetime),
waits AS (
    SELECT e.id, epoch_us(min(p.pickup_datetime)) - epoch_us(any_value(e.dropoff_datetime)) AS us
    FROM ended e JOIN taxi_trips p ON p.medallion = e.medallion AND p.hack_license = e.hack_license
         AND p.pickup_datetime > e.dropoff_datetime
    GROUP BY e.id)
SELECT (CAST((CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR) || '_' || CAST((CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR)) AS grid_cell,
       CAST(hour(dropoff_datetime) AS INTEGER) AS hour, count(*) AS n_dropoffs,
       count(*) FILTER (us <= 3600000000) AS n_followed,
       median(us / 1000000) FILTER (us <= 3600000000) AS median_wait_secs
FROM ended LEFT JOIN waits USING (id) GROUP BY 1, 2
