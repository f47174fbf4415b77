SELECT courseid, userid, num_week, department_name
FROM ${keyed_logs} LEFT JOIN departments ON depart_id = id
