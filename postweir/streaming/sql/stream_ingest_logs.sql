SELECT folder, capture_date, line_no, id, user_id, text, place, retweet_count, fav_count, urls
FROM ${checked_log_lines}, LATERAL ${flat_post}
WHERE reason IS NULL AND capture_date IS NOT NULL AND NOT in_error_log
