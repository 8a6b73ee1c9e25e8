SELECT retweeted_status.id_str AS original_id,
       time_bucket(INTERVAL 15 MINUTES, record_time) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT "user".id_str) AS accounts
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ${timed_captures})
WHERE original_id IS NOT NULL AND record_time IS NOT NULL
GROUP BY original_id, window_start
HAVING accounts >= 5
