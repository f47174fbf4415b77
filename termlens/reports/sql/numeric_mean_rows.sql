SELECT courseid, userid, num_week, COLUMNS('_avg$') FROM ${numeric_logs}
