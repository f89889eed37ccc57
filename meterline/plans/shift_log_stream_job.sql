WITH trips AS (SELECT f[2] AS hack_license,
       (CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(f[3], 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') END) AS pickup_datetime,
       (CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(f[4], 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S') END) AS dropoff_datetime,
       (CASE WHEN regexp_full_match(f[17], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CASE WHEN TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) = round(TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)), 2) THEN TRY_CAST(TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) END END) AS total_amount
FROM (SELECT line_id, string_split(line, ',') AS f FROM trip_lines WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*') AND NOT coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false))),
spans AS (
    SELECT *, max(dropoff_datetime) OVER (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM trips WHERE dropoff_datetime >= pickup_datetime),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR pickup_datetime > before + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime ROWS UNBOUNDED PRECEDING) AS shift
    FROM spans)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end, count(*) AS n_trips,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22, 2)) AS total_amount
FROM numbered GROUP BY hack_license, shift
