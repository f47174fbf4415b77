SELECT courseid, userid, num_week FROM user_logs WHERE namer_level = '5'
