SELECT record_time::DATE AS day,
       CASE WHEN days BETWEEN 0 AND 89 THEN 'under_90' WHEN days BETWEEN 90 AND 364 THEN 'under_365'
            WHEN days >= 365 THEN 'older' ELSE 'unknown' END AS age_band,
       count(*) AS posts, count(retweeted_status) AS reposts,
       count(DISTINCT "user".id_str) AS accounts, posts / sum(posts) OVER (PARTITION BY day) AS share
FROM (SELECT *, floor(epoch(record_time - account_time) / 86400) AS days FROM ${latest_records})
WHERE record_time IS NOT NULL
GROUP BY day, age_band
