WITH profiles AS (
    SELECT id, screen_name, name, location,
           try_cast(regexp_extract(followers_count, '^\d{1,18}$') AS BIGINT) AS followers_count,
           request_datetime, 0 AS sighting_no
    FROM lake_users
    WHERE regexp_full_match(id, '\d+') AND request_datetime IS NOT NULL
    UNION ALL
    SELECT id_str, screen_name, name, location, followers_count, NULL, sighting_no
    FROM ${account_sightings}
)
SELECT id, screen_name, name, location, followers_count,
       CASE WHEN sighting_no = 0 THEN 'kept'
            WHEN min(sighting_no) OVER (PARTITION BY id) = 0 THEN 'updated'
            ELSE 'inserted' END AS action
FROM profiles
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY sighting_no DESC, request_datetime DESC, followers_count DESC NULLS LAST,
             screen_name DESC NULLS LAST, name DESC NULLS LAST, location DESC NULLS LAST
) = 1
