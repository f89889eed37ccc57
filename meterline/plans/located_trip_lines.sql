SELECT line_id, string_split(line, ',')[1] AS medallion, string_split(line, ',')[2] AS hack_license,
       (CASE WHEN regexp_full_match(string_split(line, ',')[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(string_split(line, ',')[4], 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(string_split(line, ',')[4], '%Y-%m-%d %H:%M:%S') END) AS dropoff_datetime,
       (CASE WHEN regexp_full_match(string_split(line, ',')[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS dropoff_longitude, (CASE WHEN regexp_full_match(string_split(line, ',')[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) AS dropoff_latitude
FROM trip_lines WHERE (CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
            WHEN coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false) THEN 'header'
            WHEN len(string_split(line, ',')) <> 17 THEN 'field_count'
            WHEN (CASE WHEN regexp_full_match(string_split(line, ',')[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(string_split(line, ',')[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'bad_dropoff'
            WHEN (CASE WHEN regexp_full_match(string_split(line, ',')[9], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[9], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) = 0 OR (CASE WHEN regexp_full_match(string_split(line, ',')[10], '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') AND isfinite(TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(string_split(line, ',')[10], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE) END) = 0 THEN 'zero_dropoff'
       END) IS NULL
