SELECT capture_date, count(*) AS captures, count(*) FILTER (is_new) AS new_posts,
       count(*) FILTER (NOT is_new) AS repeats, count(*) - count(lag) AS bad_times,
       count(*) FILTER (lag > 86400) AS late,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag
FROM (
    SELECT capture_date, floor(epoch(captured_at - record_time))::BIGINT AS lag,
           capture_id = min(capture_id) OVER (PARTITION BY id_str) AS is_new
    FROM ${timed_captures}
)
GROUP BY capture_date
