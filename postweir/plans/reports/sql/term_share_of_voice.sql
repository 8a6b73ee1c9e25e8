SELECT term_id, term, created_at::DATE AS day,
       count(DISTINCT id) FILTER (contains(lower(text), lower(term))) AS matches,
       count(DISTINCT id) AS day_posts, matches / day_posts AS share
FROM search_terms JOIN search_index ON term <> '' AND created_at IS NOT NULL
GROUP BY term_id, term, day
