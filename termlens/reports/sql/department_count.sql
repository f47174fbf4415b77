SELECT count(depart) AS department_count FROM (SELECT DISTINCT depart FROM user_logs)
