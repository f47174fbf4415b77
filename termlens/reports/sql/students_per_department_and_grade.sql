SELECT namer_level, department_name, count(userid) AS student_count
FROM (SELECT DISTINCT namer_level, department_name, userid FROM ${matched_logs})
GROUP BY ALL
