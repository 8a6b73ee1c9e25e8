WITH RECURSIVE flows AS MATERIALIZED (
    SELECT DISTINCT author_id, reposter_id FROM ${reposts_between_accounts}
), reached(user_id, hops, source_id) USING KEY (user_id) AS (
    SELECT DISTINCT id_str, 0, id_str FROM ${account_sightings} WHERE verified
    UNION ALL
    SELECT reposter_id, min(hops) + 1, min(source_id)
    FROM reached JOIN flows ON author_id = user_id
    WHERE reposter_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY reposter_id
)
SELECT user_id, hops, source_id
FROM (SELECT DISTINCT unnest([author_id, reposter_id]) AS user_id FROM flows)
LEFT JOIN reached USING (user_id)
