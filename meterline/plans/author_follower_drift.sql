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
posts AS (SELECT msg_id, received_at, screen_name, followers FROM classified WHERE reason IS NULL),
ordered AS (SELECT screen_name, followers,
                   row_number() OVER (PARTITION BY screen_name ORDER BY received_at, msg_id) AS from_first,
                   row_number() OVER (PARTITION BY screen_name ORDER BY received_at DESC, msg_id DESC) AS from_last
            FROM posts)
SELECT screen_name, count(*) AS n_posts, min(followers) AS min_followers, max(followers) AS max_followers,
       max(followers) - min(followers) AS spread,
       max(CASE WHEN from_first = 1 THEN followers END) AS first_followers,
       max(CASE WHEN from_last = 1 THEN followers END) AS last_followers,
       max(CASE WHEN from_last = 1 THEN followers END) - max(CASE WHEN from_first = 1 THEN followers END) AS drift
FROM ordered GROUP BY screen_name
