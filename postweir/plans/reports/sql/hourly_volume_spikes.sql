WITH records AS (
    SELECT id_str, date_trunc('hour', record_time) AS hour_start FROM ${latest_records}
), hours AS (
    SELECT hour_start, count(id_str) AS posts
    FROM (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM records
    ) LEFT JOIN records USING (hour_start)
    GROUP BY hour_start
)
SELECT hour_start, posts, prior_posts / 24 AS baseline,
       coalesce(posts >= 5 AND 8 * posts > prior_posts, false) AS is_spike
FROM (
    SELECT *, if(count(*) OVER day_before = 24, sum(posts) OVER day_before, NULL) AS prior_posts
    FROM hours
    WINDOW day_before AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
