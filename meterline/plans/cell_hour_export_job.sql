WITH cell_hours AS (
    WITH located_lines AS (
        SELECT line_id, string_split(line, ',')[1] AS medallion, string_split(line, ',')[2] AS hack_license,
               (CASE WHEN regexp_full_match(string_split(line, ',')[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(string_split(line, ',')[4], 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(string_split(line, ',')[4], '%Y-%m-%d %H:%M:%S') END) AS dropoff_datetime,
               (CASE WHEN regexp_full_match(string_split(line, ',')[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS dropoff_longitude, (CASE WHEN regexp_full_match(string_split(line, ',')[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS dropoff_latitude
        FROM trip_lines WHERE (CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
                    WHEN coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false) THEN 'header'
                    WHEN len(string_split(line, ',')) <> 17 THEN 'field_count'
                    WHEN (CASE WHEN regexp_full_match(string_split(line, ',')[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(string_split(line, ',')[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'bad_dropoff'
                    WHEN (CASE WHEN regexp_full_match(string_split(line, ',')[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) = 0 OR (CASE WHEN regexp_full_match(string_split(line, ',')[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) = 0 THEN 'zero_dropoff'
               END) IS NULL
    ),
    poi_rows AS (
        SELECT (CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat, (CAST(round(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon, poi
        FROM poi_places WHERE lat IS NOT NULL AND lon IS NOT NULL),
    poi_index AS (
        SELECT cell_lat, cell_lon, (CAST(cell_lat AS VARCHAR) || '_' || CAST(cell_lon AS VARCHAR)) AS grid_cell,
               count(*) AS n_poi_rows, list_sort(list(DISTINCT poi)) AS pois
        FROM poi_rows GROUP BY cell_lat, cell_lon),
    dropoffs AS (
        SELECT dropoff_datetime, (CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lat, (CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS cell_lon
        FROM located_lines WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude <> 0 AND dropoff_latitude <> 0 AND dropoff_datetime IS NOT NULL),
    pairs AS (
        SELECT i.grid_cell, CAST(d.dropoff_datetime AS DATE) AS dropoff_date, CAST(hour(d.dropoff_datetime) AS INTEGER) AS hour, i.pois
        FROM dropoffs d JOIN poi_rows p ON d.cell_lat = p.cell_lat AND d.cell_lon = p.cell_lon
        JOIN poi_index i ON d.cell_lat = i.cell_lat AND d.cell_lon = i.cell_lon)
    SELECT grid_cell, dropoff_date, hour, count(*) AS n, any_value(pois) AS pois
    FROM pairs GROUP BY grid_cell, dropoff_date, hour
)
SELECT row_number() OVER (ORDER BY dropoff_date DESC, grid_cell, hour) AS order_no,
       grid_cell || ' , ' || lpad(CAST(hour AS VARCHAR), 2, '0') || ' , ' || strftime(dropoff_date, '%d-%m-%Y') || ' , '
           || CAST(n AS VARCHAR) || ' , [' || array_to_string(pois, ', ') || ']' AS line
FROM cell_hours
