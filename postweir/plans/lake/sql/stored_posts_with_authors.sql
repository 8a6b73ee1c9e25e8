WITH posts AS (
    SELECT id, request_datetime, count(*) OVER (PARTITION BY id, request_datetime) AS stored_rows,
           user_id, try_cast(regexp_extract(retweet_count, '^\d{1,18}$') AS BIGINT) AS retweets
    FROM lake_posts
    WHERE regexp_full_match(id, '\d+') AND request_datetime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, request_datetime ORDER BY retweets DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
), authors AS (
    SELECT id AS user_id, request_datetime, screen_name,
           try_cast(regexp_extract(followers_count, '^\d{1,18}$') AS BIGINT) AS followers
    FROM lake_users
    WHERE regexp_full_match(id, '\d+')
    QUALIFY row_number() OVER (
        PARTITION BY id, request_datetime
        ORDER BY followers DESC NULLS LAST, screen_name DESC NULLS LAST
    ) = 1
)
SELECT id, request_datetime, stored_rows, user_id, retweets AS retweet_count,
       authors.user_id IS NOT NULL AS has_author, screen_name, followers AS followers_count
FROM posts LEFT JOIN authors USING (user_id, request_datetime)
