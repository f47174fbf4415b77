WITH matched AS ${matched_logs},
grades AS (
    SELECT id, avg(namer_level::INT) AS avg_grade
    FROM (SELECT DISTINCT id, courseid, userid, namer_level FROM matched)
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND namer_level IN ('2', '3', '4', '5')
    GROUP BY id
)
SELECT d.id, d.department_name,
       count(DISTINCT courseid) AS course_count,
       count(DISTINCT userid) AS student_count,
       coalesce(sum(s_all), 0)::BIGINT AS total_events,
       count(DISTINCT userid) FILTER (namer_level = '5') AS excellent_students,
       count(DISTINCT userid) FILTER (namer_level = '2') AS failing_students,
       any_value(avg_grade) AS avg_grade
FROM departments d
LEFT JOIN matched ON matched.id = d.id
LEFT JOIN grades ON grades.id = d.id
GROUP BY d.id, d.department_name
