WITH rides AS (
    SELECT row_number() OVER () AS id, medallion, pickup_datetime AS t, pickup_latitude AS a, pickup_longitude AS b, dropoff_latitude AS c, dropoff_longitude AS d,
           (CAST(round(CAST(CAST(pickup_longitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS lon,
           (CAST(round(CAST(CAST(pickup_latitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS lat
    FROM taxi_trips
    WHERE pickup_datetime IS NOT NULL AND pickup_latitude <> 0 AND pickup_longitude <> 0 AND dropoff_latitude <> 0 AND dropoff_longitude <> 0
      AND pickup_latitude BETWEEN -90 AND 90 AND dropoff_latitude BETWEEN -90 AND 90
      AND pickup_longitude BETWEEN -180 AND 180 AND dropoff_longitude BETWEEN -180 AND 180),
shared AS (
    SELECT DISTINCT x.id FROM rides x JOIN rides y ON y.t BETWEEN x.t - INTERVAL 5 MINUTE AND x.t + INTERVAL 5 MINUTE AND x.medallion <> y.medallion
    WHERE 2 * 6371000 * asin(least(1.0, sqrt(pow(sin(radians(x.a - y.a) / 2), 2) + cos(radians(x.a)) * cos(radians(y.a)) * pow(sin(radians(x.b - y.b) / 2), 2)))) <= 500
      AND 2 * 6371000 * asin(least(1.0, sqrt(pow(sin(radians(x.c - y.c) / 2), 2) + cos(radians(x.c)) * cos(radians(y.c)) * pow(sin(radians(x.d - y.d) / 2), 2)))) <= 500)
SELECT CAST(lon AS VARCHAR) || '_' || CAST(lat AS VARCHAR) AS grid_cell, CAST(hour(t) AS INTEGER) AS hour, count(*) AS n_trips, count(shared.id) AS n_shareable
FROM rides LEFT JOIN shared USING (id) GROUP BY lon, lat, hour(t)
