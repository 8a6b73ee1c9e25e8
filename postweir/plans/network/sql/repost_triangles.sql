WITH links AS MATERIALIZED (
    SELECT DISTINCT unnest([reposter_id, author_id]) AS a, unnest([author_id, reposter_id]) AS b
    FROM ${reposts_between_accounts}
), closed AS (
    SELECT x.a, count(*) AS found
    FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a
)
SELECT a AS user_id, degree, coalesce(found, 0) AS triangles,
       if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM (SELECT a, count(*) AS degree FROM links GROUP BY a) LEFT JOIN closed USING (a)
