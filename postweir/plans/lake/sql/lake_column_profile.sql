SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 'None') AS none_count,
       count(*) FILTER (regexp_full_match(value, '\d+')) AS digit_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM (
    SELECT 'lake_posts' AS table_name, *
    FROM lake_posts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lake_users', * FROM lake_users UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lake_retweets', *
    FROM lake_retweets UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
