SELECT id, hit.created_at AS posted_at, if(id_str IS NULL, 'missing', 'fetched') AS outcome,
       "user".id_str AS poster_id,
       if(retweeted_status IS NULL, full_text, retweeted_status.full_text) AS full_text
FROM (SELECT * FROM ${keyword_matches} ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 100) AS hit
LEFT JOIN statuses USING (id)
