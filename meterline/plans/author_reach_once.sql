WITH records AS (
    SELECT seq, received_at, split_part(piece, '<===>', 1) AS screen_name,
           CASE WHEN regexp_full_match(split_part(piece, '<===>', 2), '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*')
                THEN TRY_CAST(regexp_replace(split_part(piece, '<===>', 2), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END AS followers
    FROM (SELECT seq, received_at, unnest(string_split(segment, 'user_name_fc:')) AS piece
          FROM (SELECT seq, received_at, unnest(string_split(line, '||')) AS segment FROM relay_lines)
          WHERE contains(segment, 'user_name_fc:'))
    WHERE contains(piece, '<===>'))
SELECT screen_name, CAST(sum(followers) AS BIGINT) AS total FROM records WHERE followers IS NOT NULL GROUP BY screen_name
