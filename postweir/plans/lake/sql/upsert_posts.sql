SELECT post.id_str AS id, post."user".id_str AS user_id, post.full_text AS text,
       post.retweet_count, post.favorite_count AS fav_count,
       min(capture_date) OVER same_post AS first_date, max(capture_date) OVER same_post AS last_date,
       count(*) OVER same_post AS sightings
FROM ${timed_captures}
WHERE post.id_str IS NOT NULL
WINDOW same_post AS (PARTITION BY post.id_str)
QUALIFY capture_id = max(capture_id) OVER same_post
