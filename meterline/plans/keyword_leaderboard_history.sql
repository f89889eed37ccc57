WITH classified AS (
    SELECT msg_id, received_at,
           CASE WHEN (json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(payload, '$.id') AS BIGINT) IS NOT NULL) THEN TRY_CAST(json_extract(payload, '$.id') AS BIGINT) END AS post_id,
           (CASE WHEN regexp_full_match(json_extract_string(payload, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND CAST(substr(json_extract_string(payload, '$.created_at'), 18, 2) AS INTEGER) < 60 THEN TRY_STRPTIME(json_extract_string(payload, '$.created_at'), '%Y-%m-%d %H:%M:%S') END) AS created_at,
           json_extract_string(payload, '$.user.screen_name') AS screen_name,
           TRY_CAST(json_extract(payload, '$.user.followers_count') AS BIGINT) AS followers,
           json_extract_string(payload, '$.text') AS text,
           CASE WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
                WHEN coalesce(json_type(payload, '$.text') = 'VARCHAR' AND json_type(payload, '$.user') = 'OBJECT'
                              AND json_type(payload, '$.user.screen_name') = 'VARCHAR' AND (json_type(payload, '$.user.followers_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(payload, '$.user.followers_count') AS BIGINT) IS NOT NULL), false)
                THEN NULL ELSE 'missing_field' END AS reason
    FROM (SELECT msg_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM post_feed)),
kept AS (SELECT screen_name, followers, received_at FROM classified WHERE reason IS NULL AND regexp_matches(text, '(?i)(^|[^\p{L}\p{N}_])data([^\p{L}\p{N}_]|$)')),
windows AS (
    SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
           screen_name, CAST(sum(followers) AS BIGINT) AS reach
    FROM (SELECT screen_name, followers,
                 epoch_us(received_at) - (epoch_us(received_at) % 20000000) - 20000000 * unnest(generate_series(0, 14)) AS start_us
          FROM kept WHERE followers IS NOT NULL)
    GROUP BY start_us, screen_name),
slides AS (SELECT unnest(generate_series((SELECT min(window_end) FROM windows), (SELECT max(window_end) FROM windows),
                                         INTERVAL 20 SECOND)) AS slide_end),
totals AS (SELECT s.slide_end, w.screen_name, CAST(sum(w.reach) AS BIGINT) AS total
           FROM slides s JOIN windows w ON w.window_end <= s.slide_end GROUP BY s.slide_end, w.screen_name),
ranked AS (SELECT slide_end, CAST(row_number() OVER (PARTITION BY slide_end ORDER BY total DESC, screen_name) AS INTEGER) AS rank,
                  screen_name, total FROM totals)
SELECT slide_end, rank, screen_name, total FROM ranked WHERE rank <= 20
