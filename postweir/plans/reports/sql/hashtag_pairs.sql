WITH uses AS (
    SELECT id_str, lower(hashtag.text) AS tag, count(*) OVER (PARTITION BY tag) AS posts
    FROM ${latest_posts}, unnest(entities.hashtags) AS tags(hashtag)
    WHERE hashtag.text <> ''
    GROUP BY id_str, tag
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.posts AS posts_a, b.posts AS posts_b,
       together / a.posts AS confidence,
       together * (SELECT count(DISTINCT id_str) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a JOIN uses b ON a.id_str = b.id_str AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.posts, b.posts
HAVING together >= 2
