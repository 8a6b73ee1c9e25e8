WITH edges AS (
    SELECT reposter_id, author_id, count(DISTINCT repost_id) AS reposts,
           count(DISTINCT original_id) AS originals, min(captured_at) AS first_seen,
           max(captured_at) AS last_seen
    FROM ${reposts_between_accounts}
    GROUP BY ALL
)
SELECT *, reposts / sum(reposts) OVER (PARTITION BY reposter_id) AS out_share,
       EXISTS (
           FROM edges back
           WHERE back.reposter_id = edges.author_id AND back.author_id = edges.reposter_id
       ) AS is_mutual
FROM edges
