SELECT record_time::DATE AS day, count(*) AS posts, count(retweeted_status) AS reposts,
       posts - reposts AS originals, count(*) FILTER (is_quote_status) AS quotes,
       count(*) FILTER (list_count([u.url FOR u IN entities.urls]) > 0) AS with_links,
       count(DISTINCT "user".id_str) AS accounts, reposts / posts AS repost_share
FROM ${latest_records}
WHERE record_time IS NOT NULL
GROUP BY day
