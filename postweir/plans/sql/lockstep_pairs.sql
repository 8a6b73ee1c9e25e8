-- Accounts whose first reposts of three or more originals are at most ten seconds apart.
WITH firsts AS (
    SELECT "user".id_str AS account, retweeted_status.id_str AS original,
           epoch(min(record_time)) AS seconds, count(*) OVER (PARTITION BY account) AS originals
    FROM ${latest_records}
    WHERE account IS NOT NULL AND original IS NOT NULL AND record_time IS NOT NULL
    GROUP BY account, original
)
SELECT a.account AS account_a, b.account AS account_b, count(*) AS coincidences,
       a.originals AS originals_a, b.originals AS originals_b,
       avg(abs(a.seconds - b.seconds)) AS mean_gap
FROM firsts a JOIN firsts b USING (original)
WHERE a.account < b.account AND abs(a.seconds - b.seconds) <= 10
GROUP BY ALL
HAVING count(*) >= 3
