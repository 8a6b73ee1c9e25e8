SELECT word, count(*) AS occurrences, (sum(occurrences) OVER ())::BIGINT AS total_words
FROM (
    SELECT unnest(regexp_split_to_array(lower(post.full_text), '[\s\v]')) AS word
    FROM ${timed_captures}
)
WHERE word <> ''
GROUP BY word
QUALIFY 200 * occurrences >= total_words
