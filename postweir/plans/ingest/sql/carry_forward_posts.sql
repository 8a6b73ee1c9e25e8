SELECT capture_id, capture_date, original.id_str AS post_id, original."user".id_str AS author_id,
       if(links IS NULL, NULL,
          coalesce(list_aggregate([u.url FOR u IN links], 'string_agg', ', '), 'None')) AS urls,
       retweeted_status IS NULL AND original IS NOT NULL AS is_stale
FROM (
    SELECT *,
           last_value(retweeted_status IGNORE NULLS) OVER so_far AS original,
           last_value(retweeted_status.entities.urls IGNORE NULLS) OVER so_far AS links
    FROM captures
    WINDOW so_far AS (PARTITION BY capture_date ORDER BY capture_id)
)
