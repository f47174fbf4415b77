SELECT courseid, count(depart) AS department_count
FROM (SELECT DISTINCT courseid, depart FROM user_logs)
GROUP BY ALL
