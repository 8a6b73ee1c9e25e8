SELECT id, created_at, text
FROM ${keyword_matches} AS hit
WHERE created_at IS NOT NULL AND NOT EXISTS (
    FROM captures
    WHERE id_str = id::VARCHAR
      AND captured_at BETWEEN hit.created_at AND hit.created_at + INTERVAL 24 HOURS
)
