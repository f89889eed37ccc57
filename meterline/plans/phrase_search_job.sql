WITH files AS (SELECT string_agg(line, chr(10) ORDER BY line_id) AS body FROM corpus_lines GROUP BY file_name),
parts AS (SELECT unnest(string_split(regexp_replace(body, '<doc id="([0-9]+)"', chr(1) || '\1"', 'g'), chr(1))[2:]) AS part FROM files),
pages AS (SELECT regexp_extract(part, '^([0-9]+)"', 1) AS page_id,
                 CASE WHEN contains(part, '>') THEN split_part(substr(part, strpos(part, '>') + 1), '</doc>', 1) ELSE '' END AS body FROM parts),
texts AS (SELECT page_id, ' ' || array_to_string(list_filter(list_transform(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+'),
                 lambda p: upper(regexp_replace(p, '[^A-Za-z]', '', 'g'))), lambda w: w <> ''), '  ') || ' ' AS words FROM pages),
phrases AS (SELECT unnest(['during the', 'time and', 'the car', 'protein and', 'the the']) AS phrase),
starts AS (SELECT phrase, page_id, words, ' ' || replace(upper(phrase), ' ', '  ') || ' ' AS wanted FROM texts, phrases),
found AS (SELECT phrase, page_id, len(list_filter(range(1, length(words) + 1), lambda i: substr(words, i, length(wanted)) = wanted)) AS n
          FROM starts WHERE contains(words, wanted))
SELECT phrase, page_id, CAST(sum(n) AS BIGINT) AS n FROM found GROUP BY ALL
