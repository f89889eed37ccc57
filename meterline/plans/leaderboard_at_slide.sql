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
totals AS (SELECT screen_name, CAST(sum(reach) AS BIGINT) AS total FROM windows
           WHERE window_end <= TIMESTAMP '2019-10-07 12:00:00' GROUP BY screen_name)
SELECT CAST(row_number() OVER (ORDER BY total DESC, screen_name) AS INTEGER) AS rank, screen_name, total
FROM totals ORDER BY rank LIMIT 20
