WITH located AS (
    SELECT * FROM taxi_trips WHERE dropoff_datetime IS NOT NULL AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
    AND dropoff_longitude <> 0 AND dropoff_latitude <> 0),
placed AS (
    SELECT 3 AS place_level, CAST((CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS VARCHAR) || '_' || CAST((CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 3) AS DOUBLE) + 0.0) AS VARCHAR) AS place, * FROM located
    UNION ALL SELECT 2 AS place_level, CAST((CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR) || '_' || CAST((CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) + 0.0) AS VARCHAR) AS place, * FROM located
    UNION ALL SELECT 1 AS place_level, CAST((CAST(round(CAST(CAST(dropoff_latitude AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) + 0.0) AS VARCHAR) || '_' || CAST((CAST(round(CAST(CAST(dropoff_longitude AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) + 0.0) AS VARCHAR) AS place, * FROM located
    UNION ALL SELECT 0, 'all', * FROM located),
timed AS (SELECT *, unnest([strftime(dropoff_datetime, '%Y-%m-%d %H'), strftime(dropoff_datetime, '%Y-%m-%d'), 'all']) AS period FROM placed)
SELECT place_level, place, period, count(*) AS n_dropoffs, count(DISTINCT medallion) AS n_taxis FROM timed GROUP BY ALL
