WITH mentions AS (
    SELECT "user".id_str AS author_id, lower(mention[2:]) AS handle, count(DISTINCT id_str) AS posts
    FROM ${latest_posts},
         unnest(regexp_extract_all(regexp_replace(full_text, '\b@', ' ', 'g'), '@\w+')) AS found(mention)
    WHERE author_id IS NOT NULL
    GROUP BY ALL
), owners AS (
    SELECT lower(screen_name) AS handle, arg_max(id_str, sighting_no) AS mentioned_id
    FROM ${account_sightings}
    GROUP BY handle
)
SELECT author_id, handle, posts, mentioned_id FROM mentions LEFT JOIN owners USING (handle)
