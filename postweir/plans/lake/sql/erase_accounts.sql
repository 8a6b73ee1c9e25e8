SELECT * FROM (
    SELECT 'lake_posts' AS table_name, user_id, id AS post_id, text AS label, request_datetime, created_at
    FROM lake_posts
    UNION ALL
    SELECT 'lake_users', id, NULL, screen_name, request_datetime, created_at FROM lake_users
    UNION ALL
    SELECT 'lake_retweets', retweet_user_id, post_id, source, request_datetime, created_at FROM lake_retweets
) ANTI JOIN erasure_requests USING (user_id)
