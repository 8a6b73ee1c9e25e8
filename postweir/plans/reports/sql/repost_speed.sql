SELECT original_id, count(*) AS reposts, min(delay) AS first_delay,
       list(delay ORDER BY delay)[(reposts + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * reposts + 9) // 10] AS p90_delay, max(delay) AS last_delay,
       count(*) FILTER (delay < 3600) AS in_first_hour,
       first(delay // 3600 ORDER BY in_hour DESC, delay) AS peak_hour
FROM (
    SELECT retweeted_status.id_str AS original_id, epoch(record_time - post_time)::BIGINT AS delay,
           count(*) OVER (PARTITION BY original_id, delay // 3600) AS in_hour
    FROM ${latest_records}
    WHERE original_id IS NOT NULL AND record_time >= post_time
)
GROUP BY original_id
HAVING reposts >= 5
