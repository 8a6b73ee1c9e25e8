WITH carried AS (
    SELECT capture_id, "user" AS poster,
           last_value(retweeted_status IGNORE NULLS) OVER so_far AS post,
           last_value(retweeted_status.entities.urls IGNORE NULLS) OVER so_far AS links
    FROM captures
    WINDOW so_far AS (PARTITION BY capture_date ORDER BY capture_id)
), filled AS (
    SELECT capture_id,
           flat.* REPLACE (if(links IS NULL, NULL,
               coalesce(list_aggregate([u.url FOR u IN links], 'string_agg', ', '), 'None')) AS urls),
           author.* EXCLUDE (id) REPLACE (poster.profile_link_color AS profile_color,
                                          poster.profile_background_color AS background_color)
    FROM (SELECT *, post."user" AS account FROM carried WHERE post IS NOT NULL),
         LATERAL ${flat_post} AS flat, LATERAL ${flat_user} AS author
)
SELECT * FROM (SELECT capture_id FROM captures) LEFT JOIN filled USING (capture_id)
