WITH stored AS (
    SELECT try_strptime(left(created_at, 10), '%Y_%m_%d')::DATE AS run_date,
           post_id, retweet_user_id, lang,
           if(is_fav IN ('True', 'False'), is_fav = 'True', NULL) AS is_fav, source,
           try_cast(regexp_extract(fav_counts, '^\d{1,18}$') AS BIGINT) AS fav_counts,
           if(is_retweet IN ('True', 'False'), is_retweet = 'True', NULL) AS is_retweet,
           try_cast(regexp_extract(retweet_count, '^\d{1,18}$') AS BIGINT) AS retweet_count,
           'lake' AS origin
    FROM lake_retweets
    WHERE regexp_full_match(post_id, '\d+') AND request_datetime IS NOT NULL AND run_date IS NOT NULL
)
SELECT * FROM stored
UNION ALL
SELECT capture_date, id_str, "user".id_str, lang, favorited, source, favorite_count, retweeted,
       retweet_count, 'captures'
FROM captures
WHERE capture_date NOT IN (SELECT run_date FROM stored)
