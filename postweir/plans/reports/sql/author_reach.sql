WITH profiles AS (
    SELECT "user".id_str AS reposter_id, arg_max("user", capture_id) AS profile
    FROM captures
    GROUP BY reposter_id
), reposts AS (
    SELECT *, row_number() OVER (PARTITION BY author_id, reposter_id) = 1 AS is_first
    FROM ${reposts_between_accounts}
)
SELECT author_id, count(DISTINCT original_id) AS originals, count(DISTINCT repost_id) AS reposts,
       count(*) FILTER (is_first) AS reposters,
       count(*) FILTER (is_first AND profile.verified) AS verified_reposters,
       coalesce(sum(profile.followers_count) FILTER (is_first), 0)::BIGINT AS potential_reach
FROM reposts JOIN profiles USING (reposter_id)
GROUP BY author_id
