WITH course AS (
    SELECT * FROM ${departments_per_course}
    WHERE courseid IS NOT NULL
    ORDER BY department_count DESC, courseid
    LIMIT 1
), votes AS (
    SELECT DISTINCT courseid, userid, namer_level
    FROM user_logs
    WHERE userid IS NOT NULL AND namer_level IN ('2', '3', '4', '5')
)
SELECT courseid, department_count, avg(namer_level::INT) AS avg_grade
FROM course LEFT JOIN votes USING (courseid)
GROUP BY ALL
