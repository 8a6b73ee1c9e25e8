SELECT capture_date,
       row_number() OVER (PARTITION BY capture_date ORDER BY reposters DESC, original_id)::INT AS day_rank,
       original_id, reposters, post."user".id_str AS author_id, post.full_text AS text,
       post.retweet_count
FROM (
    SELECT capture_date, retweeted_status.id_str AS original_id,
           count(DISTINCT "user".id_str) AS reposters, arg_max(retweeted_status, capture_id) AS post
    FROM captures
    WHERE original_id IS NOT NULL AND "user".id_str IS NOT NULL
    GROUP BY capture_date, original_id
)
QUALIFY day_rank <= 10
