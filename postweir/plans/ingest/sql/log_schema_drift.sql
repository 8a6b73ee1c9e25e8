WITH objects AS (
    SELECT capture_date, object, count(*) OVER (PARTITION BY capture_date) AS object_lines
    FROM ${described_log_lines}
    WHERE capture_date IS NOT NULL AND NOT in_error_log AND object IS NOT NULL
), paths AS (
    SELECT capture_date, object_lines, node.key AS path, node.type
    FROM objects, json_each(object) AS node
    UNION ALL
    SELECT capture_date, object_lines, 'user.' || node.key, node.type
    FROM objects, json_each(object, '$.user') AS node
    WHERE json_type(object, '$.user') = 'OBJECT'
)
SELECT capture_date, path, object_lines, count(*) AS present,
       count(*) FILTER (type = 'NULL') AS null_values,
       path IN ('id_str', 'full_text', 'lang', 'source', 'created_at', 'geo', 'coordinates',
                'contributors', 'place', 'retweet_count', 'favorite_count', 'is_quote_status',
                'favorited', 'retweeted', 'entities', 'user', 'retweeted_status', 'user.id_str',
                'user.name', 'user.lang', 'user.verified', 'user.location', 'user.time_zone',
                'user.created_at', 'user.description', 'user.screen_name', 'user.geo_enabled',
                'user.friends_count', 'user.profile_link_color', 'user.followers_count',
                'user.favourites_count', 'user.profile_background_color') AS declared,
       min(capture_date) OVER (PARTITION BY path) AS first_date
FROM paths
GROUP BY capture_date, path, object_lines
