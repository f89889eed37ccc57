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
cell_hours AS (SELECT grid_cell, dropoff_date, hour, count(*) AS n FROM pairs GROUP BY grid_cell, dropoff_date, hour),
baseline AS (SELECT dropoff_date, hour, avg(n) AS avg_n FROM cell_hours GROUP BY dropoff_date, hour),
rated AS (SELECT c.grid_cell, c.dropoff_date, c.hour, c.n, c.n / b.avg_n AS ratio,
                 CAST(c.dropoff_date AS TIMESTAMP) + to_hours(c.hour) AS hour_start
          FROM cell_hours c JOIN baseline b ON c.dropoff_date = b.dropoff_date AND c.hour = b.hour),
best AS (SELECT CAST(row_number() OVER (ORDER BY ratio DESC, grid_cell, dropoff_date, hour) AS INTEGER) AS rank,
                grid_cell, hour, dropoff_date, ratio, n, hour_start
         FROM rated ORDER BY ratio DESC, grid_cell, dropoff_date, hour LIMIT 20),
span AS (SELECT CAST(date_diff('hour', min(hour_start), max(hour_start)) AS BIGINT) + 2 AS n_hours FROM rated),
probes AS (SELECT b.rank, g AS offset_hours FROM best b, span, generate_series(1, span.n_hours) t(g)),
first_break AS (
    SELECT p.rank, min(p.offset_hours) AS first_break
    FROM probes p JOIN best b ON p.rank = b.rank
    WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.grid_cell = b.grid_cell AND r.ratio > 1
                        AND r.hour_start = b.hour_start + to_hours(p.offset_hours))
    GROUP BY p.rank)
SELECT b.rank, b.grid_cell, b.hour, b.dropoff_date, b.ratio, b.n,
       CAST(CASE WHEN b.ratio > 1 THEN f.first_break - 1 ELSE 0 END AS BIGINT) AS n_following_hours,
       b.hour_start + to_hours(CASE WHEN b.ratio > 1 THEN f.first_break - 1 ELSE 0 END) AS run_end
FROM best b JOIN first_break f ON b.rank = f.rank
