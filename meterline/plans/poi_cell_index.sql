WITH poi_rows AS (
    SELECT (CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat, (CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon, poi
    FROM poi_places WHERE lat IS NOT NULL AND lon IS NOT NULL),
poi_index AS (
    SELECT cell_lat, cell_lon, (CAST(cell_lat AS VARCHAR) || '_' || CAST(cell_lon AS VARCHAR)) AS grid_cell,
           count(*) AS n_poi_rows, list_sort(list(DISTINCT poi)) AS pois
    FROM poi_rows GROUP BY cell_lat, cell_lon)
SELECT grid_cell, cell_lat, cell_lon, n_poi_rows, pois FROM poi_index
