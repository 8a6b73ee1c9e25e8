SELECT capture_id, tag_no::INT AS tag_no, capture_date, id_str AS post_id, "user".id_str AS user_id,
       hashtag.text AS tag, lower(hashtag.text) AS tag_lower
FROM captures, unnest(entities.hashtags) WITH ORDINALITY AS tags(hashtag, tag_no)
WHERE hashtag.text IS NOT NULL
