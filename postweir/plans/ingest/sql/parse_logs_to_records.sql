SELECT folder, file_name, line_no, capture_date, record.id_str,
       make_timestamp(epoch_us(try_strptime(record.created_at, '%a %b %d %H:%M:%S %z %Y'))) AS posted_at,
       record."user".id_str AS poster_id, posts[2].id_str AS original_id, record.full_text,
       record.lang, record.retweet_count, coalesce(len(record.entities.urls), 0)::INT AS url_count
FROM ${checked_log_lines}
WHERE reason IS NULL AND capture_date IS NOT NULL
