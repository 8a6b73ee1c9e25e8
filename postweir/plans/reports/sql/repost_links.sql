SELECT id_str AS repost_id, "user".id_str AS reposter_id, post.id_str AS original_id,
       post."user".id_str AS author_id, record_time AS reposted_at, post_time AS posted_at,
       epoch(record_time - post_time)::BIGINT AS delay_seconds,
       post.id_str IN (SELECT id_str FROM captures) AS original_captured
FROM ${latest_records}
WHERE retweeted_status.id_str IS NOT NULL
