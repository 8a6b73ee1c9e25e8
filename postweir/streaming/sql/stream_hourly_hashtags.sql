SELECT date_trunc('hour', record_time) AS hour_start, lower(hashtag.text) AS tag,
       count(DISTINCT id_str) AS posts, count(DISTINCT "user".id_str) AS accounts
FROM ${timed_captures}, unnest(entities.hashtags) AS tags(hashtag)
WHERE record_time IS NOT NULL AND hashtag.text <> ''
GROUP BY ALL
