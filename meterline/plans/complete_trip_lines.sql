SELECT line_id, string_split(line, ',')[1] AS medallion, string_split(line, ',')[2] AS hack_license
FROM trip_lines WHERE NOT coalesce(regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'medallion', false) AND len(string_split(line, ',')) = 17
