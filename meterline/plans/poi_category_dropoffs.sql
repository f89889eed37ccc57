WITH poi_categories AS (
    SELECT DISTINCT (CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat,
           (CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon, category
    FROM poi_places WHERE lat IS NOT NULL AND lon IS NOT NULL),
dropoffs AS (
    SELECT dropoff_datetime, (CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat, (CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon
    FROM taxi_trips WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude <> 0 AND dropoff_latitude <> 0 AND dropoff_datetime IS NOT NULL)
SELECT c.category, CAST(d.dropoff_datetime AS DATE) AS dropoff_date, CAST(hour(d.dropoff_datetime) AS INTEGER) AS hour,
       count(DISTINCT (d.cell_lat, d.cell_lon)) AS n_cells, CAST(count(*) AS BIGINT) AS n_trips
FROM dropoffs d JOIN poi_categories c ON d.cell_lat = c.cell_lat AND d.cell_lon = c.cell_lon
GROUP BY c.category, CAST(d.dropoff_datetime AS DATE), CAST(hour(d.dropoff_datetime) AS INTEGER)
