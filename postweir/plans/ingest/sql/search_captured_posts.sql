SELECT row_number() OVER (ORDER BY post_time DESC NULLS LAST, id_str DESC)::INT AS hit_rank,
       id_str AS id, "user".id_str AS user_id, post_time AS posted_at, full_text AS text
FROM ${latest_posts}
WHERE contains(lower(full_text), 'brasil')
QUALIFY hit_rank <= 100
