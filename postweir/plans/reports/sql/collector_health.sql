WITH days AS (
    SELECT folder, capture_date, bool_or(in_error_log) AS failed
    FROM ${described_log_lines}
    WHERE capture_date IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT folder,
           unnest(generate_series(min(capture_date), (SELECT max(capture_date) FROM days),
                                  INTERVAL 1 DAY))::DATE AS capture_date
    FROM days
    GROUP BY folder
)
SELECT folder, capture_date,
       CASE WHEN failed THEN 'error' WHEN NOT failed THEN 'success' ELSE 'silent' END AS status,
       count(line) - count(reason) AS valid_lines, count(reason) AS invalid_lines,
       count(DISTINCT record.id_str) FILTER (reason IS NULL) AS posts
FROM expected
LEFT JOIN days USING (folder, capture_date)
LEFT JOIN ${checked_log_lines} USING (folder, capture_date)
GROUP BY ALL
