WITH stored AS (
    SELECT id, count(*) AS stored_rows,
           max(try_cast(regexp_extract(retweet_count, '^\d{1,18}$') AS BIGINT)) AS old_retweet_count
    FROM lake_posts
    WHERE regexp_full_match(id, '\d+') AND request_datetime IS NOT NULL
    GROUP BY id
)
SELECT stored.id, if(id_str IS NULL, 'deleted', 'refreshed') AS action, stored_rows,
       full_text AS text, retweet_count, favorite_count AS fav_count, old_retweet_count,
       retweet_count - old_retweet_count AS gain
FROM stored LEFT JOIN statuses ON id_str = stored.id
QUALIFY row_number() OVER (PARTITION BY stored.id ORDER BY statuses.id DESC) = 1
