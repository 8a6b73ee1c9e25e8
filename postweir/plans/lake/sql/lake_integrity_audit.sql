WITH stored AS (
    SELECT dataset, account, left(created_at, 10) AS run_day, request_datetime IS NOT NULL AS whole
    FROM (
        SELECT 'posts' AS dataset, user_id AS account, created_at, request_datetime FROM lake_posts
        UNION ALL SELECT 'users', id, created_at, request_datetime FROM lake_users
        UNION ALL SELECT 'retweets', retweet_user_id, created_at, request_datetime FROM lake_retweets
    )
), known AS (
    SELECT DISTINCT run_day, account FROM stored WHERE dataset = 'users' AND whole
), marked AS (
    SELECT stored.*, whole AND stored.account IS NOT NULL AND known.account IS NULL AS is_orphan
    FROM stored LEFT JOIN known USING (run_day, account)
)
SELECT run_day,
       count(*) FILTER (whole AND dataset = 'posts') AS posts,
       count(*) FILTER (whole AND dataset = 'users') AS users,
       count(*) FILTER (whole AND dataset = 'retweets') AS retweets,
       count(*) FILTER (NOT whole) AS torn_rows,
       count(*) FILTER (is_orphan AND dataset = 'posts') AS orphan_posts,
       count(*) FILTER (is_orphan AND dataset = 'retweets') AS orphan_retweets,
       posts = retweets AND users = 2 * posts
           AND torn_rows + orphan_posts + orphan_retweets = 0 AS is_sound
FROM marked
GROUP BY run_day
