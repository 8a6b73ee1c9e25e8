-- The valid lines of the logs that get loaded, with the stamps of the run.
SELECT record, post, capture_date,
       '2022-07-15_03-00-00' AS request_datetime, '2022_07_15-03_00_00' AS ingested_at
FROM ${checked_log_lines}
WHERE reason IS NULL AND capture_date IS NOT NULL AND in_error_log = day_failed
