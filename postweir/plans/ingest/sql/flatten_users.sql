SELECT flat.*, capture_id, role
FROM (
    SELECT capture_id, unnest([0, 1]) AS role, unnest([post."user", "user"]) AS account
    FROM ${timed_captures}
), LATERAL ${flat_user} AS flat
