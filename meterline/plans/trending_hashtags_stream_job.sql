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
posts AS (SELECT received_at, text FROM classified WHERE reason IS NULL
          QUALIFY post_id IS NULL OR row_number() OVER (PARTITION BY post_id ORDER BY received_at, msg_id) = 1),
tags AS (SELECT received_at, unnest(list_distinct(regexp_extract_all(lower(text), '(^|[^\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 2))) AS hashtag FROM posts),
windows AS (SELECT hashtag, epoch_us(received_at) - (epoch_us(received_at) % 20000000) - 20000000 * unnest(generate_series(0, 14)) AS start_us FROM tags),
counts AS (SELECT start_us, hashtag, count(*) AS n_posts FROM windows GROUP BY ALL)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY start_us ORDER BY n_posts DESC, hashtag) AS INTEGER) AS rank, hashtag, n_posts
FROM counts QUALIFY rank <= 20
