-- Extracts for other tools; `termlens sql --output` saves each result whole.

SELECT * FROM enriched_user_logs;

SELECT department_name, count(DISTINCT courseid) AS course_count
FROM user_logs JOIN departments ON depart_id = id
GROUP BY department_name;

SELECT courseid, array_join(sort_array(collect_set(department_name)), ', ') AS departments
FROM (SELECT DISTINCT courseid, depart_id FROM user_logs) JOIN departments ON depart_id = id
GROUP BY courseid
HAVING min(id) <> max(id);

SELECT department_name FROM departments WHERE department_name = 'a;b';
