SELECT * FROM user_logs
