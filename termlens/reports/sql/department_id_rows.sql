SELECT courseid, userid, num_week, depart, depart_id FROM ${keyed_logs}
