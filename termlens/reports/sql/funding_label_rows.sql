SELECT courseid, userid, num_week, name_osno,
       CASE name_osno WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE name_osno END AS funding
FROM user_logs
