SELECT courseid, userid, num_week FROM ${keyed_logs} WHERE depart_id IS NOT NULL
