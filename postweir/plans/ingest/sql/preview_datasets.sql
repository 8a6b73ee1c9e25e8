WITH resolved AS ${timed_captures}
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY capture_id, role)::INT AS row_no,
       capture_id, id, label
FROM (
    SELECT 'posts' AS dataset, capture_id, 0 AS role, flat.id, flat.text AS label
    FROM resolved, LATERAL ${flat_post} AS flat
    WHERE NOT contains(flat.urls, 'None')
    UNION ALL SELECT 'users', capture_id, 0, post."user".id_str, post."user".screen_name FROM resolved
    UNION ALL SELECT 'users', capture_id, 1, "user".id_str, "user".screen_name FROM resolved
    UNION ALL SELECT 'retweets', capture_id, 0, id_str, lang FROM resolved
)
QUALIFY row_no <= 2
