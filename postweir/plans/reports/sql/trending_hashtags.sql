WITH counts AS (
    SELECT record_time::DATE AS day, lower(hashtag.text) AS tag, count(DISTINCT id_str) AS posts
    FROM ${latest_records}, unnest(entities.hashtags) AS tags(hashtag)
    WHERE record_time IS NOT NULL AND hashtag.text <> ''
    GROUP BY ALL
), scored AS (
    SELECT today.*, coalesce(sum(earlier.posts), 0)::BIGINT AS prior_posts,
           7 * (today.posts + 1) / (prior_posts + 7) AS score
    FROM counts today
    LEFT JOIN counts earlier ON earlier.tag = today.tag AND today.day - earlier.day BETWEEN 1 AND 7
    WHERE today.posts >= 3
    GROUP BY today.day, today.tag, today.posts
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, posts DESC, tag)::INT AS day_rank,
       tag, posts, prior_posts, score
FROM scored
QUALIFY day_rank <= 10
