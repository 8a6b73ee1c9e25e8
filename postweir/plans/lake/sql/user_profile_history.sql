WITH marked AS (
    SELECT *, struct_pack(screen_name, name, description, location, verified) AS profile,
           profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id_str ORDER BY sighting_no) AS changed
    FROM ${account_sightings}
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY id_str ORDER BY sighting_no)::INT AS version
    FROM marked
)
SELECT id_str AS user_id, version, screen_name, name, description, location, verified,
       arg_min(captured_at, sighting_no) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id_str ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY id_str, version, screen_name, name, description, location, verified
