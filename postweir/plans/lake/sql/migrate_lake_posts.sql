SELECT id, user_id, text, nullif(place, 'None') AS place, source,
       if(is_pair, numbers[1], NULL) AS longitude, if(is_pair, numbers[2], NULL) AS latitude,
       try_cast(regexp_extract(retweet_count, '^\d{1,18}$') AS BIGINT) AS retweet_count,
       try_cast(regexp_extract(fav_count, '^\d{1,18}$') AS BIGINT) AS fav_count,
       if(is_quote IN ('True', 'False'), is_quote = 'True', NULL) AS is_quote,
       if(urls <> 'None', string_split(urls, ', '), []) AS urls, requested_at
FROM (
    SELECT *, try_strptime(request_datetime, '%Y-%m-%d_%H-%M-%S') AS requested_at,
           try_cast(regexp_extract(coordinates, '\[[^\]]*\]') AS DOUBLE[]) AS numbers,
           len(numbers) = 2 AND list_count(numbers) = 2 AS is_pair
    FROM lake_posts
)
WHERE regexp_full_match(id, '\d+') AND strftime(requested_at, '%Y-%m-%d_%H-%M-%S') = request_datetime
