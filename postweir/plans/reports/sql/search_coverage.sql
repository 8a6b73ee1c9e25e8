SELECT created_at::DATE AS day, count(*) AS matches, count(*) FILTER (by_itself) AS captured,
       count(*) FILTER (embedded AND NOT by_itself) AS only_embedded,
       matches - captured - only_embedded AS missed, (captured + only_embedded) / matches AS coverage
FROM (
    SELECT created_at,
           EXISTS (FROM captures WHERE id_str = id::VARCHAR) AS by_itself,
           EXISTS (FROM captures WHERE retweeted_status.id_str = id::VARCHAR) AS embedded
    FROM ${keyword_matches}
    WHERE created_at IS NOT NULL
)
GROUP BY day
