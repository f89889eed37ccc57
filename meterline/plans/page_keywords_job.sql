WITH files AS (SELECT string_agg(line, chr(10) ORDER BY line_id) AS body FROM corpus_lines GROUP BY file_name),
parts AS (SELECT unnest(string_split(regexp_replace(body, '<doc id="([0-9]+)"', chr(1) || '\1"', 'g'), chr(1))[2:]) AS part FROM files),
pages AS (SELECT regexp_extract(part, '^([0-9]+)"', 1) AS page_id,
                 CASE WHEN contains(part, '>') THEN split_part(substr(part, strpos(part, '>') + 1), '</doc>', 1) ELSE '' END AS body FROM parts),
words AS (SELECT page_id, unnest(list_filter(list_transform(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+'),
                 lambda p: upper(regexp_replace(p, '[^A-Za-z]', '', 'g'))), lambda w: w <> '')) AS word FROM pages),
counts AS (SELECT page_id, word, count(*) AS n FROM words GROUP BY ALL),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
scored AS (SELECT page_id, word, n, round(n * ln((SELECT count(DISTINCT page_id) FROM pages) / d), 6) AS score FROM counts JOIN spread USING (word))
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored QUALIFY rank <= 10
