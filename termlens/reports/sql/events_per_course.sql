SELECT courseid, sum(s_all)::BIGINT AS total_events FROM user_logs GROUP BY ALL
