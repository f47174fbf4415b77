SELECT courseid, userid, num_week FROM user_logs WHERE namer_level IN ('2', '3', '4', '5')
