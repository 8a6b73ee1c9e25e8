SELECT date_trunc('week', capture_date)::DATE AS week,
       coalesce(nullif(trim(replace(label, '&amp;', '&'), ' '), ''), 'unknown') AS app,
       count(*) AS posts, count(retweeted_status) AS reposts,
       count(DISTINCT "user".id_str) AS accounts, posts / sum(posts) OVER (PARTITION BY week) AS share
FROM (
    SELECT *, if(source LIKE '%>%<%', regexp_extract(source, '>([^<]*)<', 1), source) AS label
    FROM ${latest_records}
)
GROUP BY week, app
