-- The last result of the bundled example script.
WITH supplied AS (
    SELECT id, department_name, userid, s_all_avg
    FROM ${numeric_logs}
    JOIN (SELECT DISTINCT depart, id, department_name FROM ${matched_logs}) USING (depart)
)
SELECT department_name, count(DISTINCT userid) AS students, count(*) AS log_rows,
       avg(s_all_avg) AS average_activity
FROM supplied
GROUP BY ALL
