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
    JOIN poi_index i ON d.cell_lat = i.cell_lat AND d.cell_lon = i.cell_lon),
active AS (SELECT DISTINCT grid_cell, CAST(dropoff_date AS TIMESTAMP) + to_hours(hour) AS active_hour FROM pairs),
spans AS (SELECT grid_cell, min(active_hour) AS first_hour, max(active_hour) AS last_hour FROM active GROUP BY grid_cell),
every_hour AS (SELECT grid_cell, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour_start FROM spans),
idle AS (SELECT e.grid_cell, e.hour_start FROM every_hour e
         WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.grid_cell = e.grid_cell AND a.active_hour = e.hour_start)),
runs AS (SELECT grid_cell, hour_start,
                hour_start - to_hours(CAST(row_number() OVER (PARTITION BY grid_cell ORDER BY hour_start) AS BIGINT)) AS run_key
         FROM idle)
SELECT grid_cell, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end, CAST(count(*) AS BIGINT) AS n_hours
FROM runs GROUP BY grid_cell, run_key
