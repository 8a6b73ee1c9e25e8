WITH located AS (
    SELECT "user".id_str AS author_id, place.full_name AS place_name,
           list_filter(
               [list_reverse(coordinates.coordinates), geo.coordinates],
               lambda p: len(p) = 2 AND abs(p[1]) <= 90 AND abs(p[2]) <= 180 AND p <> [0, 0]
           )[1] AS point,
           floor(point[1])::INT AS lat_cell, floor(point[2])::INT AS lon_cell
    FROM ${latest_posts}
)
SELECT lat_cell, lon_cell, count(*) AS posts, count(DISTINCT author_id) AS authors,
       avg(point[1]) AS mean_lat, avg(point[2]) AS mean_lon,
       first(place_name ORDER BY in_place DESC, place_name) AS top_place
FROM (
    SELECT *, count(place_name) OVER (PARTITION BY lat_cell, lon_cell, place_name) AS in_place
    FROM located
    WHERE point IS NOT NULL
)
GROUP BY lat_cell, lon_cell
