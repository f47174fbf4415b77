WITH changes AS (
    SELECT id, stored.department_name AS old_name, offered.department_name AS new_name
    FROM departments stored FULL JOIN ${latest_department_edition} offered USING (id)
    WHERE old_name IS DISTINCT FROM new_name AND EXISTS ${accepted_department_files}
)
SELECT id,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            ELSE 'renamed' END AS change,
       old_name, new_name, count(depart_id) AS log_rows, count(DISTINCT courseid) AS course_count
FROM changes LEFT JOIN ${keyed_logs} ON depart_id = id
GROUP BY ALL
