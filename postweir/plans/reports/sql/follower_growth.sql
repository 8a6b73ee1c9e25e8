WITH closings AS (
    SELECT id_str AS user_id, capture_date, arg_max(followers_count, sighting_no) AS followers,
           followers - lag(followers) OVER (PARTITION BY id_str ORDER BY capture_date) AS jump
    FROM ${account_sightings}
    WHERE followers_count IS NOT NULL
    GROUP BY id_str, capture_date
)
SELECT user_id, min(capture_date) AS first_date, max(capture_date) AS last_date,
       arg_min(followers, capture_date) AS first_followers,
       arg_max(followers, capture_date) AS last_followers, count(*)::INT AS days_seen,
       last_followers - first_followers AS gain, gain / (last_date - first_date) AS gain_per_day,
       max(jump) AS max_jump, first(capture_date ORDER BY jump DESC NULLS LAST, capture_date) AS jump_date
FROM closings
GROUP BY user_id
HAVING days_seen >= 2
