SELECT folder, file_name, line_no, is_hit AS erased, if(is_hit, '', line) AS line
FROM (
    SELECT *, list_has_any(
        if(object IS NULL, regexp_extract_all(line, '[0-9]+'),
           json_extract_string(object, ['$.user.id_str', '$.retweeted_status.user.id_str'])),
        (SELECT list(DISTINCT user_id) FROM erasure_requests)) IS TRUE AS is_hit
    FROM ${described_log_lines}
)
