WITH events AS (
    SELECT "user".id_str AS user_id, record_time, count(DISTINCT id_str) AS posts,
           record_time - lag(record_time) OVER (PARTITION BY user_id ORDER BY record_time) AS gap
    FROM ${timed_captures}
    WHERE user_id IS NOT NULL AND record_time IS NOT NULL
    GROUP BY user_id, record_time
)
SELECT user_id, min(record_time) AS session_start, max(record_time) AS session_end,
       sum(posts)::BIGINT AS posts
FROM (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTES)
               OVER (PARTITION BY user_id ORDER BY record_time) AS session_no
    FROM events
)
GROUP BY user_id, session_no
