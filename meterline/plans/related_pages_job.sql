WITH files AS (SELECT string_agg(line, chr(10) ORDER BY line_id) AS body FROM corpus_lines GROUP BY file_name),
parts AS (SELECT unnest(string_split(regexp_replace(body, '<doc id="([0-9]+)"', chr(1) || '\1"', 'g'), chr(1))[2:]) AS part FROM files),
pages AS (SELECT regexp_extract(part, '^([0-9]+)"', 1) AS page_id,
                 CASE WHEN contains(part, '>') THEN split_part(substr(part, strpos(part, '>') + 1), '</doc>', 1) ELSE '' END AS body FROM parts),
words AS (SELECT page_id, unnest(list_filter(list_transform(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+'),
                 lambda p: upper(regexp_replace(p, '[^A-Za-z]', '', 'g'))), lambda w: w <> '')) AS word FROM pages),
tokens AS (SELECT unnest(list_filter(list_transform(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'),
                  lambda p: upper(regexp_replace(p, '[^A-Za-z]', '', 'g'))), lambda w: w <> '')) AS word FROM corpus_lines),
vocabulary AS (SELECT word FROM tokens GROUP BY word ORDER BY count(*) DESC, word LIMIT 5000),
counts AS (SELECT page_id, word, count(*) AS n FROM words WHERE word IN (FROM vocabulary) GROUP BY ALL),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
weights AS (SELECT page_id, word, n * ln((SELECT count(DISTINCT page_id) FROM pages) / d) AS w FROM counts JOIN spread USING (word)),
lengths AS (SELECT page_id, sqrt(sum(w * w)) AS length FROM weights GROUP BY page_id HAVING length > 0),
products AS (SELECT a.page_id, b.page_id AS related_page_id, sum(a.w * b.w) AS product
             FROM weights a JOIN weights b ON a.word = b.word AND a.page_id <> b.page_id GROUP BY ALL),
scored AS (SELECT p.page_id, related_page_id, round(product / (a.length * b.length), 6) AS score
           FROM products p JOIN lengths a ON a.page_id = p.page_id JOIN lengths b ON b.page_id = related_page_id)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY score DESC, related_page_id) AS INTEGER) AS rank, related_page_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 5
