WITH tokens AS (
    SELECT line_id, unnest(generate_series(0, len(words) - 1)) AS pos, unnest(words) AS word
    FROM (SELECT line_id, list_filter(list_transform(regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+'),
                 lambda p: upper(regexp_replace(p, '[^A-Za-z]', '', 'g'))), lambda w: w <> '') AS words
          FROM corpus_lines)),
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word),
vocab AS (SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) - 1 AS INTEGER) AS position
          FROM counts ORDER BY n DESC, word LIMIT 5000)
SELECT word, n, position FROM vocab
