SELECT flat.*, capture_date, request_datetime, ingested_at
FROM (SELECT *, unnest([post."user", record."user"]) AS account FROM ${loaded_log_lines}),
     LATERAL ${flat_user} AS flat
