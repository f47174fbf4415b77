WITH activity AS (
    SELECT userid, count(DISTINCT courseid) AS courses,
           coalesce(sum(s_all), 0)::BIGINT AS total_events,
           count(DISTINCT num_week) FILTER (s_all > 0) AS active_weeks
    FROM user_logs
    WHERE userid IS NOT NULL
    GROUP BY ALL
), results AS (
    SELECT userid, avg(grade) AS avg_grade,
           bool_or(grade = 2) AS fails, bool_and(grade = 5) AS excels
    FROM ${enrolment_grades}
    GROUP BY ALL
)
SELECT activity.*, avg_grade,
       CASE WHEN avg_grade IS NULL THEN 'ungraded' WHEN fails THEN 'failing'
            WHEN excels THEN 'excellent' ELSE 'passing' END AS standing
FROM activity LEFT JOIN results USING (userid)
