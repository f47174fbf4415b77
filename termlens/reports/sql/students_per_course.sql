SELECT courseid, count(DISTINCT userid) AS student_count FROM user_logs GROUP BY ALL
