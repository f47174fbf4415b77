SELECT department_count, count(*) AS course_count FROM ${departments_per_course} GROUP BY ALL
