WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([reposter_id, author_id]) AS user_id, unnest([author_id, reposter_id]) AS other
    FROM ${reposts_between_accounts}
), labels(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM labels changed JOIN links USING (user_id) JOIN recurring.labels known ON known.user_id = other
    WHERE changed.component_id < known.component_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
