SELECT avg(s_all) AS avg_events FROM user_logs
