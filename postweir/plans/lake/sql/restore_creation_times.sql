WITH evidence AS (
    SELECT unnest(['retweets', 'retweets', 'users', 'users']) AS dataset,
           unnest([id_str, original.id_str, "user".id_str, original."user".id_str]) AS id,
           unnest([created_at, original.created_at, "user".created_at, original."user".created_at]) AS t
    FROM (SELECT id_str, created_at, "user", retweeted_status AS original FROM captures
          UNION ALL SELECT id_str, created_at, "user", retweeted_status FROM statuses)
), times AS (
    SELECT dataset, id, min(make_timestamp(epoch_us(try_strptime(t, '%a %b %d %H:%M:%S %z %Y')))) AS earliest
    FROM evidence
    WHERE regexp_full_match(t, '\w{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}')
    GROUP BY ALL
)
SELECT dataset, id, earliest AS created_at, request_datetime, stamp AS ingested_at
FROM (SELECT 'users' AS dataset, id, request_datetime, created_at AS stamp FROM lake_users
      UNION ALL SELECT 'retweets', post_id, request_datetime, created_at FROM lake_retweets)
LEFT JOIN times USING (dataset, id)
WHERE regexp_full_match(id, '[0-9]+') AND request_datetime IS NOT NULL
