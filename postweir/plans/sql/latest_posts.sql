-- Each effective post as its latest capture shows it.
SELECT post.*, post_time
FROM ${timed_captures}
WHERE post.id_str IS NOT NULL
QUALIFY capture_id = max(capture_id) OVER (PARTITION BY post.id_str)
