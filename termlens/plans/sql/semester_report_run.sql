SELECT 'average_activity' AS report, NULL::VARCHAR AS subject, average_activity AS figure
FROM ${average_activity}
UNION ALL SELECT 'department_count', NULL, department_count FROM ${department_count}
UNION ALL SELECT 'shared_course_count', NULL, shared_course_count FROM ${shared_course_count}
UNION ALL SELECT 'courses_per_department', * FROM ${courses_per_department}
UNION ALL SELECT 'departments_per_course', courseid::VARCHAR, department_count
          FROM ${departments_per_course}
UNION ALL SELECT 'grade_distribution', * FROM ${grade_distribution}
UNION ALL SELECT 'most_active_student', userid::VARCHAR, total_logs FROM ${most_active_student}
UNION ALL SELECT 'weekly_average_events', num_week::VARCHAR, avg_events
          FROM ${weekly_average_events}
UNION ALL SELECT 'top_department_excellent', * FROM ${top_department_excellent}
UNION ALL SELECT 'top_department_failing', * FROM ${top_department_failing}
UNION ALL SELECT 'peak_week_by_funding', name_osno, avg_s_all FROM ${peak_week_by_funding}
UNION ALL SELECT 'most_shared_course_grade', courseid::VARCHAR, avg_grade
          FROM ${most_shared_course_grade}
UNION ALL SELECT 'shared_course_departments', courseid::VARCHAR, NULL
          FROM ${shared_course_departments}
