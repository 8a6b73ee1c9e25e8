-- Each time a capture shows an account, numbered in log order.
SELECT account.*, capture_date, captured_at,
       row_number() OVER (ORDER BY capture_id, is_poster) AS sighting_no
FROM (
    SELECT capture_id, capture_date, captured_at,
           unnest([retweeted_status."user", "user"]) AS account, unnest([false, true]) AS is_poster
    FROM captures
)
WHERE account.id_str IS NOT NULL
