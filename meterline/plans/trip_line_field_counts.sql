SELECT CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, count(*) AS n_lines,
       count(*) FILTER (WHERE coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false)) AS n_headers
FROM trip_lines GROUP BY 1
