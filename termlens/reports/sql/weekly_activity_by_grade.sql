SELECT num_week,
       avg(s_all) FILTER (grade = 2) AS avg_events_2,
       avg(s_all) FILTER (grade = 3) AS avg_events_3,
       avg(s_all) FILTER (grade = 4) AS avg_events_4,
       avg(s_all) FILTER (grade = 5) AS avg_events_5
FROM user_logs JOIN ${enrolment_grades} USING (courseid, userid)
WHERE grade IS NOT NULL AND num_week IS NOT NULL
GROUP BY ALL
