WITH teaching AS (SELECT DISTINCT courseid, id FROM ${matched_logs})
SELECT *
FROM ${course_department_names} named
WHERE (SELECT count(*) FROM teaching WHERE courseid IS NOT DISTINCT FROM named.courseid) > 1
