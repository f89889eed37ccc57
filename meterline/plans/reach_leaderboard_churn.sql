WITH records AS (
    SELECT seq, received_at, split_part(piece, '<===>', 1) AS screen_name,
           CASE WHEN regexp_full_match(split_part(piece, '<===>', 2), '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*')
                THEN TRY_CAST(regexp_replace(split_part(piece, '<===>', 2), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END AS followers
    FROM (SELECT seq, received_at, unnest(string_split(segment, 'user_name_fc:')) AS piece
          FROM (SELECT seq, received_at, unnest(string_split(line, '||')) AS segment FROM relay_lines)
          WHERE contains(segment, 'user_name_fc:'))
    WHERE contains(piece, '<===>')),
windows AS (
    SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
           screen_name, CAST(sum(followers) AS BIGINT) AS reach
    FROM (SELECT screen_name, followers,
                 epoch_us(received_at) - (epoch_us(received_at) % 20000000) - 20000000 * unnest(generate_series(0, 14)) AS start_us
          FROM records WHERE followers IS NOT NULL)
    GROUP BY start_us, screen_name),
slides AS (SELECT unnest(generate_series((SELECT min(window_end) FROM windows), (SELECT max(window_end) FROM windows),
                                         INTERVAL 20 SECOND)) AS slide_end),
totals AS (SELECT s.slide_end, w.screen_name, CAST(sum(w.reach) AS BIGINT) AS total
           FROM slides s JOIN windows w ON w.window_end <= s.slide_end GROUP BY s.slide_end, w.screen_name),
ranked AS (SELECT slide_end, CAST(row_number() OVER (PARTITION BY slide_end ORDER BY total DESC, screen_name) AS INTEGER) AS rank,
                  screen_name, total FROM totals),
boards AS (SELECT slide_end, screen_name FROM ranked WHERE rank <= 20),
before AS (SELECT slide_end + INTERVAL 20 SECOND AS slide_end, screen_name FROM boards),
published AS (SELECT DISTINCT slide_end FROM boards),
entered AS (SELECT b.slide_end, b.screen_name FROM boards b
            WHERE NOT EXISTS (SELECT 1 FROM before p WHERE p.slide_end = b.slide_end AND p.screen_name = b.screen_name)),
exited AS (SELECT p.slide_end, p.screen_name FROM before p
           WHERE p.slide_end IN (SELECT slide_end FROM published)
             AND NOT EXISTS (SELECT 1 FROM boards b WHERE b.slide_end = p.slide_end AND b.screen_name = p.screen_name))
SELECT s.slide_end,
       CAST((SELECT count(*) FROM entered e WHERE e.slide_end = s.slide_end) AS BIGINT) AS n_entered,
       CAST((SELECT count(*) FROM exited x WHERE x.slide_end = s.slide_end) AS BIGINT) AS n_exited,
       coalesce((SELECT list_sort(list(e.screen_name)) FROM entered e WHERE e.slide_end = s.slide_end), []) AS entered,
       coalesce((SELECT list_sort(list(x.screen_name)) FROM exited x WHERE x.slide_end = s.slide_end), []) AS exited
FROM published s
