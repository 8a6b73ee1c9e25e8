SELECT dataset, capture_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (
    SELECT capture_date,
           unnest(['posts', 'users', 'users', 'retweets']) AS dataset,
           unnest([post.id_str, post."user".id_str, "user".id_str, id_str]) AS id
    FROM ${timed_captures}
)
GROUP BY ALL
