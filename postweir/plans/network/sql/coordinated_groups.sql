WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([account_a, account_b]) AS user_id, unnest([account_b, account_a]) AS other
    FROM ${lockstep_pairs}
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT other, reached FROM reach JOIN links USING (user_id)
)
SELECT user_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
       count(DISTINCT other) AS partners
FROM reach JOIN links USING (user_id)
GROUP BY user_id
