SELECT folder, capture_date, if(day_failed, 'error', 'success') AS chosen,
       count(*) FILTER (filled AND NOT in_error_log) AS success_lines,
       count(*) FILTER (filled AND in_error_log) AS error_lines,
       count(DISTINCT line) FILTER (filled AND day_failed)
           - count(DISTINCT line) FILTER (filled AND in_error_log) AS hidden_lines
FROM ${described_log_lines}
WHERE capture_date IS NOT NULL
GROUP BY folder, capture_date, day_failed
