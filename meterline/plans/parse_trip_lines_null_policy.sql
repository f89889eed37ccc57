SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
       f[1] AS medallion,
       f[2] AS hack_license,
       (CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(f[3], 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') END) AS pickup_datetime,
       (CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(f[4], 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S') END) AS dropoff_datetime,
       (CASE WHEN regexp_full_match(f[5], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[5], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[5], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS trip_time_in_secs,
       (CASE WHEN regexp_full_match(f[6], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[6], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[6], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS trip_distance,
       (CASE WHEN regexp_full_match(f[7], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[7], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[7], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS pickup_longitude,
       (CASE WHEN regexp_full_match(f[8], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[8], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[8], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS pickup_latitude,
       (CASE WHEN regexp_full_match(f[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS dropoff_longitude,
       (CASE WHEN regexp_full_match(f[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(f[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(f[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS dropoff_latitude,
       f[11] AS payment_type,
       (CASE WHEN regexp_full_match(f[12], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CASE WHEN TRY_CAST(regexp_replace(f[12], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) = round(TRY_CAST(regexp_replace(f[12], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)), 2) THEN TRY_CAST(TRY_CAST(regexp_replace(f[12], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) END END) AS fare_amount,
       (CASE WHEN regexp_full_match(f[13], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CASE WHEN TRY_CAST(regexp_replace(f[13], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) = round(TRY_CAST(regexp_replace(f[13], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)), 2) THEN TRY_CAST(TRY_CAST(regexp_replace(f[13], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) END END) AS surcharge,
       (CASE WHEN regexp_full_match(f[14], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CASE WHEN TRY_CAST(regexp_replace(f[14], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) = round(TRY_CAST(regexp_replace(f[14], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)), 2) THEN TRY_CAST(TRY_CAST(regexp_replace(f[14], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) END END) AS mta_tax,
       (CASE WHEN regexp_full_match(f[15], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CASE WHEN TRY_CAST(regexp_replace(f[15], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) = round(TRY_CAST(regexp_replace(f[15], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)), 2) THEN TRY_CAST(TRY_CAST(regexp_replace(f[15], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) END END) AS tip_amount,
       (CASE WHEN regexp_full_match(f[16], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CASE WHEN TRY_CAST(regexp_replace(f[16], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) = round(TRY_CAST(regexp_replace(f[16], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)), 2) THEN TRY_CAST(TRY_CAST(regexp_replace(f[16], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) END END) AS tolls_amount,
       (CASE WHEN regexp_full_match(f[17], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN CASE WHEN TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) = round(TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)), 2) THEN TRY_CAST(TRY_CAST(regexp_replace(f[17], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DECIMAL(38,10)) AS DECIMAL(12,2)) END END) AS total_amount
FROM (SELECT line_id, string_split(line, ',') AS f FROM trip_lines WHERE NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*') AND NOT coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false))
