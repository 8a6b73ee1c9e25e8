SELECT ['lang_place', 'lang', 'place', 'total'][grouping(language, place_name) + 1] AS level,
       coalesce(language, 'ALL') AS lang, coalesce(place_name, 'ALL') AS place, count(*) AS posts,
       count(DISTINCT "user".id_str) AS authors, coalesce(sum(retweet_count), 0)::BIGINT AS retweets,
       coalesce(sum(favorite_count), 0)::BIGINT AS favorites
FROM (
    SELECT *, coalesce(lang, 'und') AS language, coalesce(place.full_name, 'None') AS place_name
    FROM ${latest_posts}
)
GROUP BY CUBE (language, place_name)
