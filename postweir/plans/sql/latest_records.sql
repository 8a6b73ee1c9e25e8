-- Each record's latest capture.
SELECT * FROM ${timed_captures}
QUALIFY capture_id = max(capture_id) OVER (PARTITION BY id_str)
