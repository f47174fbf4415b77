SELECT stage, department_name, count(*) AS row_count, count(DISTINCT userid) AS student_count,
       count(DISTINCT courseid) AS course_count
FROM (
    SELECT 'published' AS stage, * FROM ${keyed_logs} LEFT JOIN departments ON depart_id = id
    UNION ALL
    SELECT 'reloaded', *
    FROM ${keyed_logs} LEFT JOIN ${departments_truncate_reload} ON depart_id = id
)
GROUP BY ALL
