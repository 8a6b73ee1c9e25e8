-- The log lines with their log's kind and day, which is null for a stray file.
SELECT *,
       starts_with(file_name, 'output_json_error_') AS in_error_log,
       try_cast(regexp_extract(file_name, '^output_json_(?:tweets|error)_(\d{4}-\d\d-\d\d)\.txt$', 1)
                AS DATE) AS capture_date,
       bool_or(in_error_log) OVER (PARTITION BY folder, capture_date) AS day_failed,
       regexp_matches(line, '[^\s\v]') AS filled,
       CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS object
FROM log_lines
