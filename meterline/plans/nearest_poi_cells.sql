WITH places AS (SELECT lat, lon, poi FROM poi_places WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
cells AS (
    SELECT (CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat, (CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon, count(*) AS n_trips
    FROM taxi_trips WHERE dropoff_longitude <> 0 AND dropoff_latitude <> 0
         AND dropoff_latitude BETWEEN -90 AND 90 AND dropoff_longitude BETWEEN -180 AND 180
    GROUP BY 1, 2),
bare AS (
    SELECT * FROM cells WHERE (cell_lat, cell_lon) NOT IN (
        SELECT ((CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0), (CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0)) FROM poi_places WHERE lat IS NOT NULL AND lon IS NOT NULL)),
pairs AS (
    SELECT cell_lat, cell_lon, n_trips, poi, CAST(round(2 * 6371000 * asin(least(1.0, sqrt(
               pow(sin(radians(cell_lat - lat) / 2), 2)
               + cos(radians(cell_lat)) * cos(radians(lat)) * pow(sin(radians(cell_lon - lon) / 2), 2))))) AS BIGINT) AS distance_m
    FROM bare LEFT JOIN places ON true)
SELECT CAST(cell_lat AS VARCHAR) || '_' || CAST(cell_lon AS VARCHAR) AS grid_cell, any_value(n_trips) AS n_trips,
       min(struct_pack(d := distance_m, p := poi)).p AS poi, min(distance_m) AS distance_m
FROM pairs GROUP BY cell_lat, cell_lon
