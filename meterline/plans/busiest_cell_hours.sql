WITH cell_hours AS (
    WITH poi_rows AS (
        SELECT (CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat, (CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon, poi
        FROM poi_places WHERE lat IS NOT NULL AND lon IS NOT NULL),
    poi_index AS (
        SELECT cell_lat, cell_lon, (CAST(cell_lat AS VARCHAR) || '_' || CAST(cell_lon AS VARCHAR)) AS grid_cell,
               count(*) AS n_poi_rows, list_sort(list(DISTINCT poi)) AS pois
        FROM poi_rows GROUP BY cell_lat, cell_lon),
    dropoffs AS (
        SELECT dropoff_datetime, (CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat, (CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon
        FROM taxi_trips WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude <> 0 AND dropoff_latitude <> 0 AND dropoff_datetime IS NOT NULL),
    pairs AS (
        SELECT i.grid_cell, CAST(d.dropoff_datetime AS DATE) AS dropoff_date, CAST(hour(d.dropoff_datetime) AS INTEGER) AS hour, i.pois
        FROM dropoffs d JOIN poi_rows p ON d.cell_lat = p.cell_lat AND d.cell_lon = p.cell_lon
        JOIN poi_index i ON d.cell_lat = i.cell_lat AND d.cell_lon = i.cell_lon)
    SELECT grid_cell, dropoff_date, hour, count(*) AS n, any_value(pois) AS pois
    FROM pairs GROUP BY grid_cell, dropoff_date, hour
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, grid_cell, dropoff_date, hour) AS INTEGER) AS rank,
       grid_cell, dropoff_date, hour, n, pois
FROM cell_hours ORDER BY rank LIMIT 20
