SELECT flat.*, capture_date, request_datetime, ingested_at
FROM ${loaded_log_lines}, LATERAL ${flat_retweet} AS flat
