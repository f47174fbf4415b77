SELECT department_name, student_count
FROM ${students_per_department_and_grade}
WHERE namer_level = '5'
ORDER BY student_count DESC, department_name
LIMIT 1
