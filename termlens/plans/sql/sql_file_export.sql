SELECT 1 AS statement_no, * FROM ${enriched_user_logs}
UNION ALL BY NAME SELECT 2 AS statement_no, * FROM ${courses_per_department}
UNION ALL BY NAME SELECT 3 AS statement_no, * FROM ${shared_course_departments}
UNION ALL BY NAME
SELECT 4 AS statement_no, department_name FROM departments WHERE department_name = 'a;b'
