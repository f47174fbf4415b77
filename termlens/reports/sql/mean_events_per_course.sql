SELECT courseid, avg(s_all) AS avg_events FROM user_logs GROUP BY ALL
