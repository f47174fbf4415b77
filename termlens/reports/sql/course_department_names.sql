SELECT courseid, string_agg(department_name, ', ' ORDER BY department_name) AS departments
FROM (SELECT DISTINCT courseid, department_name FROM ${matched_logs})
GROUP BY ALL
