SELECT department_name, count(courseid) AS course_count
FROM (SELECT DISTINCT department_name, courseid FROM ${matched_logs})
GROUP BY ALL
