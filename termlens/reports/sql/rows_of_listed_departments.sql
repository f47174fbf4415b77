SELECT courseid, userid, num_week, department_name FROM ${matched_logs}
