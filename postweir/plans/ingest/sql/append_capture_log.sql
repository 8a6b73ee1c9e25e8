SELECT capture_id, capture_date, id_str, full_text, retweet_count, "user".id_str AS poster_id,
       retweeted_status.id_str AS original_id, retweeted_status.full_text AS original_text,
       len(entities.hashtags)::INT AS hashtag_count
FROM captures
