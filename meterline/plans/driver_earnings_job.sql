WITH fields AS (
    SELECT line_id, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM trip_lines WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*') AND NOT coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false)),
parsed AS (
    SELECT line_id, f, (CASE WHEN regexp_full_match(f[5], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[5], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[5], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS v4,
           (CASE WHEN regexp_full_match(f[6], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[6], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[6], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS v5,
           (CASE WHEN regexp_full_match(f[7], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[7], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[7], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS v6,
           (CASE WHEN regexp_full_match(f[8], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[8], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[8], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS v7,
           (CASE WHEN regexp_full_match(f[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS v8,
           (CASE WHEN regexp_full_match(f[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS v9,
           (CASE WHEN regexp_full_match(f[17], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS v16
    FROM fields),
zero_fill AS (
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS medallion, f[2] AS hack_license, (CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(f[3], 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') END) AS pickup_datetime,
       CASE WHEN v4 IS NOT NULL THEN v4 ELSE 0.0 END AS trip_time_in_secs,
       CASE WHEN v4 IS NOT NULL AND v5 IS NOT NULL THEN v5 ELSE 0.0 END AS trip_distance,
       CASE WHEN v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL THEN v6 ELSE 0.0 END AS pickup_longitude,
       CASE WHEN v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL THEN v7 ELSE 0.0 END AS pickup_latitude,
       CASE WHEN v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL AND v8 IS NOT NULL THEN v8 ELSE 0.0 END AS dropoff_longitude,
       CASE WHEN v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL AND v8 IS NOT NULL AND v9 IS NOT NULL THEN v9 ELSE 0.0 END AS dropoff_latitude,
       CASE WHEN v4 IS NOT NULL AND v5 IS NOT NULL AND v6 IS NOT NULL AND v7 IS NOT NULL AND v8 IS NOT NULL AND v9 IS NOT NULL AND v16 IS NOT NULL THEN v16 ELSE 0.0 END AS total_amount
FROM parsed),
sums AS (SELECT hack_license, sum(CAST(total_amount AS DECIMAL(28,10))) AS s, sum(trip_time_in_secs) AS t
         FROM zero_fill WHERE hack_license IS NOT NULL GROUP BY hack_license),
rates AS (SELECT hack_license, (CAST(printf('%.2f', CASE WHEN t > 0 THEN CAST(s AS DOUBLE) / (t / 60) ELSE 0.0 END) AS DOUBLE) + 0.0) AS per_minute FROM sums)
SELECT CAST(row_number() OVER (ORDER BY per_minute DESC, hack_license) AS INTEGER) AS rank, hack_license, per_minute
FROM rates ORDER BY rank LIMIT 10
