-- Any ten rows are right. Of a single file, both engines take the first ten.
SELECT courseid, userid, num_week, s_all FROM user_logs LIMIT 10
