WITH weeks AS (
    SELECT "user".id_str AS user_id, date_trunc('week', record_time)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week, max(week) OVER () AS last_week
    FROM ${timed_captures}
    WHERE user_id IS NOT NULL AND record_time IS NOT NULL
    GROUP BY user_id, week
)
SELECT cohort_week, week_no::INT AS week_no, count(DISTINCT user_id) AS cohort_size,
       count(*) FILTER (week - cohort_week = 7 * week_no) AS active, active / cohort_size AS retention
FROM weeks, generate_series(0, (last_week - cohort_week) // 7) AS later(week_no)
GROUP BY cohort_week, later.week_no
