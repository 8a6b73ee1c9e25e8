SELECT message, count(DISTINCT "user".id_str) AS accounts, count(*) AS posts,
       min(post_time) AS first_posted, max(post_time) AS last_posted
FROM (
    SELECT *,
           array_to_string(
               [word FOR word IN regexp_split_to_array(lower(full_text), '[\s\v]')
                IF word <> '' AND NOT regexp_matches(word, '^https?://')],
               ' ') AS message
    FROM ${latest_posts}
)
WHERE "user".id_str IS NOT NULL AND length(message) >= 20
GROUP BY message
HAVING accounts >= 3
