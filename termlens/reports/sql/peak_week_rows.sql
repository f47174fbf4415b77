SELECT courseid, userid, num_week FROM user_logs WHERE num_week IN ${peak_week_number}
