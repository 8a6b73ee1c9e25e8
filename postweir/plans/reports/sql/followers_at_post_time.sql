WITH readings AS (
    SELECT id_str AS author_id, captured_at AS known_at,
           arg_max(followers_count, sighting_no) AS followers
    FROM ${account_sightings}
    WHERE followers_count IS NOT NULL
    GROUP BY ALL
), posts AS (
    SELECT id_str AS post_id, "user".id_str AS author_id, post_time AS posted_at, retweet_count
    FROM ${latest_posts}
    WHERE author_id IS NOT NULL AND post_time IS NOT NULL
)
SELECT posts.*, followers, known_at,
       if(followers > 0, retweet_count / followers, NULL) AS retweets_per_follower
FROM posts ASOF LEFT JOIN readings ON posts.author_id = readings.author_id AND posted_at >= known_at
