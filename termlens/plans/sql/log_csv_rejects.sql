SELECT file_name, record_no, reason, column_name
FROM ${checked_log_records}
WHERE reason IS NOT NULL
