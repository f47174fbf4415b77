-- An analyst's script, as `termlens sql` runs it: how active is each department's average week?

CREATE OR REPLACE TEMPORARY VIEW department_reach AS
SELECT department_name, count(DISTINCT userid) AS students
FROM enriched_user_logs
GROUP BY department_name;

CREATE OR REPLACE TEMPORARY VIEW department_pace AS
SELECT department_name, count(*) AS log_rows, avg(s_all_avg) AS average_activity
FROM user_logs JOIN departments ON depart_id = id
GROUP BY department_name;

SELECT department_name, students, log_rows, average_activity
FROM department_reach JOIN department_pace USING (department_name)
ORDER BY average_activity DESC NULLS LAST, department_name;
