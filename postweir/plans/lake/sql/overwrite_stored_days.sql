SELECT mode, capture_date,
       if(reloaded, '2022-07-16_03-00-00', '2022-07-15_03-00-00') AS request_datetime,
       if(reloaded, distinct_posts, all_rows) AS row_count, distinct_posts
FROM (
    SELECT capture_date, count(*) AS all_rows, count(DISTINCT id_str) AS distinct_posts,
           row_number() OVER (ORDER BY capture_date DESC) <= 7 AS reloaded
    FROM captures
    GROUP BY capture_date
), unnest(if(reloaded, ['dynamic', 'static'], ['dynamic'])) AS modes(mode)
