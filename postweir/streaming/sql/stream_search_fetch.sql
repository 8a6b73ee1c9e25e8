SELECT id, hit.created_at, if(id_str IS NULL, 'missing', 'fetched') AS outcome,
       "user".id_str AS poster_id, retweeted_status.id_str AS original_id,
       if(retweeted_status IS NULL, full_text, retweeted_status.full_text) AS full_text
FROM ${keyword_matches} AS hit LEFT JOIN statuses USING (id)
