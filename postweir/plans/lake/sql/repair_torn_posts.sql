SELECT head.id, user_id, head.created_at, head.text AS torn_text,
       CASE WHEN id_str IS NULL THEN 'gone'
            WHEN starts_with(full_text, coalesce(head.text, '')) THEN 'repaired'
            ELSE 'changed' END AS outcome,
       if(outcome = 'repaired', full_text, NULL) AS text
FROM lake_posts AS head
LEFT JOIN (SELECT DISTINCT ON (id_str) id_str, full_text FROM statuses ORDER BY id DESC)
       ON id_str = head.id
WHERE regexp_full_match(head.id, '\d+') AND request_datetime IS NULL
