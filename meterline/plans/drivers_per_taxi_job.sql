WITH complete AS (
    SELECT line_id, string_split(line, ',')[1] AS medallion, string_split(line, ',')[2] AS hack_license
    FROM trip_lines WHERE NOT coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false) AND len(string_split(line, ',')) = 17
), counts AS (SELECT medallion, count(DISTINCT hack_license) AS n_drivers FROM complete GROUP BY medallion)
SELECT CAST(row_number() OVER (ORDER BY n_drivers DESC, medallion) AS INTEGER) AS rank, medallion, n_drivers
FROM counts ORDER BY rank LIMIT 10
