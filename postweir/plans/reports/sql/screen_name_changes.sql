SELECT lower(screen_name) AS handle, id_str AS user_id, min(captured_at) AS first_seen,
       max(captured_at) AS last_seen, count(*) AS sightings,
       count(*) OVER (PARTITION BY user_id) AS handles_of_account,
       count(*) OVER (PARTITION BY handle) AS accounts_of_handle
FROM ${account_sightings}
WHERE screen_name <> ''
GROUP BY handle, user_id
QUALIFY handles_of_account > 1 OR accounts_of_handle > 1
