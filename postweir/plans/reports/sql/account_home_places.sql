WITH placed AS (
    SELECT "user".id_str AS user_id, trim(lower(place.full_name), ' ') AS name, count(*) AS posts
    FROM ${latest_posts} WHERE trim(place.full_name, ' ') <> '' GROUP BY ALL
), favourites AS (
    SELECT user_id, first(name ORDER BY posts DESC, name) AS by_posts, sum(posts)::BIGINT AS posts
    FROM placed GROUP BY user_id
), accounts AS (
    SELECT id_str AS user_id, trim(lower(location), ' ') AS stated,
           stated IN (SELECT name FROM placed) AS is_known
    FROM ${account_sightings} QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY id_str)
)
SELECT user_id, coalesce(by_posts, if(is_known, stated, NULL)) AS place,
       CASE WHEN posts > 0 THEN 'posts' WHEN is_known THEN 'profile' ELSE 'unknown' END AS basis,
       coalesce(posts, 0) AS placed_posts
FROM accounts LEFT JOIN favourites USING (user_id)
