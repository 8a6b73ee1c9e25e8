-- The non-blank log lines with their record, its effective post, and why they are invalid.
WITH lines AS (
    SELECT * FROM ${described_log_lines} WHERE filled
), allowed(pattern, types) AS (
    VALUES
    ('retweeted_status|user|place|geo|coordinates|entities|entities\.(urls|hashtags)\[\d+\]', ['OBJECT']),
    ('entities\.(urls|hashtags)|(geo|coordinates)\.coordinates', ['ARRAY']),
    ('(geo|coordinates)\.coordinates\[\d+\]', ['DOUBLE', 'BIGINT', 'UBIGINT']),
    ('(retweet|favorite|user\.(friends|followers|favourites))_count', ['BIGINT', 'UBIGINT']),
    ('is_quote_status|favorited|retweeted|user\.(verified|geo_enabled)', ['BOOLEAN'])
), nodes AS MATERIALIZED (
    SELECT folder, file_name, line_no, replace(node.fullkey, '"', '') AS path, node.type
    FROM lines, json_tree(object) AS node
), misfits AS (
    SELECT path, type
    FROM (SELECT DISTINCT path, type FROM nodes WHERE type <> 'NULL')
    JOIN allowed ON regexp_full_match(path, '\$\.(retweeted_status\.)?(' || pattern || ')')
    WHERE NOT list_contains(types, type)
), mistyped AS (
    SELECT DISTINCT folder, file_name, line_no, true AS has_wrong_type
    FROM nodes JOIN misfits USING (path, type)
), parsed AS (
    SELECT *,
           list_transform([object::JSON, object -> 'retweeted_status'], lambda p: from_json(p, '{
               "id_str": "VARCHAR", "full_text": "VARCHAR", "lang": "VARCHAR", "source": "VARCHAR",
               "created_at": "VARCHAR", "contributors": "VARCHAR", "place": {"full_name": "VARCHAR"},
               "geo": {"type": "VARCHAR", "coordinates": ["DOUBLE"]},
               "coordinates": {"type": "VARCHAR", "coordinates": ["DOUBLE"]},
               "retweet_count": "BIGINT", "favorite_count": "BIGINT", "is_quote_status": "BOOLEAN",
               "favorited": "BOOLEAN", "retweeted": "BOOLEAN",
               "entities": {"urls": [{"url": "VARCHAR"}]},
               "user": {
                   "id_str": "VARCHAR", "name": "VARCHAR", "lang": "VARCHAR", "verified": "BOOLEAN",
                   "location": "VARCHAR", "time_zone": "VARCHAR", "created_at": "VARCHAR",
                   "description": "VARCHAR", "screen_name": "VARCHAR", "geo_enabled": "BOOLEAN",
                   "friends_count": "BIGINT", "followers_count": "BIGINT",
                   "favourites_count": "BIGINT", "profile_link_color": "VARCHAR",
                   "profile_background_color": "VARCHAR"
               }
           }')) AS posts
    FROM lines LEFT JOIN mistyped USING (folder, file_name, line_no)
)
SELECT *, posts[1] AS record, coalesce(posts[2], posts[1]) AS post,
       CASE WHEN object IS NULL THEN 'not_json'
            WHEN has_wrong_type THEN 'wrong_type'
            WHEN posts[1].id_str IS NULL THEN 'missing_id' END AS reason
FROM parsed
