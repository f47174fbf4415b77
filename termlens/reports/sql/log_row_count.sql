SELECT count(*) AS row_count FROM user_logs
