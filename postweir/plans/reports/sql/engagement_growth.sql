WITH closings AS (
    SELECT post.id_str AS post_id, capture_date, post.retweet_count, post.favorite_count AS fav_count
    FROM ${timed_captures}
    WHERE post.id_str IS NOT NULL AND post.retweet_count IS NOT NULL
    QUALIFY capture_id = max(capture_id) OVER (PARTITION BY post.id_str, capture_date)
)
SELECT *, (capture_date - lag(capture_date) OVER by_day)::INT AS days_since,
       retweet_count - lag(retweet_count) OVER by_day AS retweet_gain,
       fav_count - lag(fav_count) OVER by_day AS fav_gain
FROM closings
WINDOW by_day AS (PARTITION BY post_id ORDER BY capture_date)
QUALIFY count(*) OVER (PARTITION BY post_id) >= 2
