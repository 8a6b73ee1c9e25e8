SELECT id_str AS user_id, screen_name, name, verified, followers_count, friends_count,
       captured_at AS seen_at, count(*) OVER (PARTITION BY id_str) AS sightings
FROM ${account_sightings}
QUALIFY sighting_no = max(sighting_no) OVER (PARTITION BY id_str)
