SELECT term_id, hit.created_at::DATE AS day,
       row_number() OVER (PARTITION BY term_id, day ORDER BY hit.created_at DESC, id DESC)::INT AS hit_rank,
       id, if(id_str IS NULL, 'missing', 'fetched') AS outcome,
       "user".id_str AS poster_id, retweeted_status.id_str AS original_id
FROM (SELECT DISTINCT * FROM search_index WHERE created_at IS NOT NULL) AS hit
JOIN search_terms ON term <> '' AND contains(lower(text), lower(term))
LEFT JOIN statuses USING (id)
QUALIFY hit_rank <= 100
