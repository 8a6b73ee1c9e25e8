-- The captures in which one known account reposts another.
SELECT "user".id_str AS reposter_id, retweeted_status."user".id_str AS author_id,
       id_str AS repost_id, retweeted_status.id_str AS original_id, captured_at
FROM captures
WHERE "user".id_str <> retweeted_status."user".id_str
