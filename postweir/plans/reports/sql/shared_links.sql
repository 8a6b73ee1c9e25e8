SELECT link.url, count(DISTINCT "user".id_str) AS accounts, count(DISTINCT id_str) AS records,
       count(DISTINCT post.id_str) AS originals, min(captured_at) AS first_seen,
       max(captured_at) AS last_seen, first("user".id_str ORDER BY capture_id) AS first_sharer
FROM ${timed_captures}, unnest(post.entities.urls) AS links(link)
WHERE link.url <> ''
GROUP BY link.url
HAVING accounts >= 2
