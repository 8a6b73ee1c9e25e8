SELECT flat.*, '2022-07-15_03-00-00' AS request_datetime, '2022_07_15-03_00_00' AS ingested_at
FROM (
    SELECT coalesce(
               retweeted_status,
               struct_pack(id_str, full_text, lang, source, created_at, geo, coordinates,
                           contributors, place, retweet_count, favorite_count, is_quote_status,
                           favorited, retweeted, entities, "user")
           ) AS post
    FROM statuses
    WHERE id IN (
        SELECT id FROM ${keyword_matches} ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 100
    )
), LATERAL ${flat_post} AS flat
