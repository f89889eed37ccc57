WITH zero_fill_rows AS (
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
FROM parsed)
SELECT * FROM zero_fill
),
null_policy_rows AS (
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
)
SELECT 'trip_time_in_secs' AS field, 4 AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE z.trip_time_in_secs IS DISTINCT FROM CAST(n.trip_time_in_secs AS DOUBLE)) AS BIGINT) AS n_differ,
       CAST(count(*) FILTER (WHERE n.trip_time_in_secs IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE z.trip_time_in_secs = 0 AND CAST(n.trip_time_in_secs AS DOUBLE) <> 0) AS BIGINT) AS n_zeroed
FROM zero_fill_rows z JOIN null_policy_rows n USING (line_id)
UNION ALL
SELECT 'trip_distance' AS field, 5 AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE z.trip_distance IS DISTINCT FROM CAST(n.trip_distance AS DOUBLE)) AS BIGINT) AS n_differ,
       CAST(count(*) FILTER (WHERE n.trip_distance IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE z.trip_distance = 0 AND CAST(n.trip_distance AS DOUBLE) <> 0) AS BIGINT) AS n_zeroed
FROM zero_fill_rows z JOIN null_policy_rows n USING (line_id)
UNION ALL
SELECT 'pickup_longitude' AS field, 6 AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE z.pickup_longitude IS DISTINCT FROM CAST(n.pickup_longitude AS DOUBLE)) AS BIGINT) AS n_differ,
       CAST(count(*) FILTER (WHERE n.pickup_longitude IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE z.pickup_longitude = 0 AND CAST(n.pickup_longitude AS DOUBLE) <> 0) AS BIGINT) AS n_zeroed
FROM zero_fill_rows z JOIN null_policy_rows n USING (line_id)
UNION ALL
SELECT 'pickup_latitude' AS field, 7 AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE z.pickup_latitude IS DISTINCT FROM CAST(n.pickup_latitude AS DOUBLE)) AS BIGINT) AS n_differ,
       CAST(count(*) FILTER (WHERE n.pickup_latitude IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE z.pickup_latitude = 0 AND CAST(n.pickup_latitude AS DOUBLE) <> 0) AS BIGINT) AS n_zeroed
FROM zero_fill_rows z JOIN null_policy_rows n USING (line_id)
UNION ALL
SELECT 'dropoff_longitude' AS field, 8 AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE z.dropoff_longitude IS DISTINCT FROM CAST(n.dropoff_longitude AS DOUBLE)) AS BIGINT) AS n_differ,
       CAST(count(*) FILTER (WHERE n.dropoff_longitude IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE z.dropoff_longitude = 0 AND CAST(n.dropoff_longitude AS DOUBLE) <> 0) AS BIGINT) AS n_zeroed
FROM zero_fill_rows z JOIN null_policy_rows n USING (line_id)
UNION ALL
SELECT 'dropoff_latitude' AS field, 9 AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE z.dropoff_latitude IS DISTINCT FROM CAST(n.dropoff_latitude AS DOUBLE)) AS BIGINT) AS n_differ,
       CAST(count(*) FILTER (WHERE n.dropoff_latitude IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE z.dropoff_latitude = 0 AND CAST(n.dropoff_latitude AS DOUBLE) <> 0) AS BIGINT) AS n_zeroed
FROM zero_fill_rows z JOIN null_policy_rows n USING (line_id)
UNION ALL
SELECT 'total_amount' AS field, 16 AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE z.total_amount IS DISTINCT FROM CAST(n.total_amount AS DOUBLE)) AS BIGINT) AS n_differ,
       CAST(count(*) FILTER (WHERE n.total_amount IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE z.total_amount = 0 AND CAST(n.total_amount AS DOUBLE) <> 0) AS BIGINT) AS n_zeroed
FROM zero_fill_rows z JOIN null_policy_rows n USING (line_id)
