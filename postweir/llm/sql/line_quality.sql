WITH texts AS (
    SELECT row_number() OVER () AS doc, *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents
    FROM (SELECT DISTINCT doc_id, source, coalesce(text, '') AS text FROM documents ORDER BY ALL)
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
           regexp_replace(lower(line), '[^\pL\pN]+', '', 'g') AS form,
           form != '' AND count(DISTINCT doc) OVER (PARTITION BY source, form)
               > greatest(3, least(20, 0.05 * host_documents)) AS is_frequent
    FROM (SELECT doc, source, host_documents, unnest(string_split(text, chr(10))) AS line FROM texts)
), by_lines AS (
    SELECT doc, count(line) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
           count(*) FILTER (is_frequent) AS n_removed_lines,
           coalesce(sum(size) FILTER (is_frequent), 0)::BIGINT AS n_removed_words
    FROM lines GROUP BY doc
), repeats AS (
    SELECT doc, phrase.first
    FROM (SELECT doc, unnest([{'first': i, 'words': words[i:i + 4]} FOR i IN range(1, len(words) - 3)]) AS phrase FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc, phrase.words) > 1
), by_phrases AS (
    SELECT doc, count(DISTINCT first + step) AS repeated FROM repeats, range(5) steps(step) GROUP BY doc
)
SELECT d.doc_id, len(words) AS n_words,
       length(regexp_replace(t.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t.text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= greatest(10, 0.3::DOUBLE * n_words) AS kept,
       n_removed_lines, n_removed_words
FROM documents d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND d.source IS NOT DISTINCT FROM t.source
            AND coalesce(d.text, '') = t.text
JOIN by_lines USING (doc) LEFT JOIN by_phrases USING (doc)
