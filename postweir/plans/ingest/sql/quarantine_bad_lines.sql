SELECT folder, file_name, line_no, reason, line FROM ${checked_log_lines} WHERE reason IS NOT NULL
