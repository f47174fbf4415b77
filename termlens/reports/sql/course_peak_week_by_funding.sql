WITH peaks AS (
    SELECT courseid, num_week
    FROM user_logs
    WHERE courseid IS NOT NULL AND num_week IS NOT NULL
    GROUP BY courseid, num_week
    QUALIFY row_number() OVER (
        PARTITION BY courseid ORDER BY sum(s_all) DESC NULLS LAST, num_week) = 1
)
SELECT courseid, name_osno,
       CASE name_osno WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE name_osno END AS funding,
       num_week AS week_number,
       avg(s_all) AS avg_s_all,
       avg(s_course_viewed) AS avg_s_course_viewed,
       avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed
FROM user_logs JOIN peaks USING (courseid, num_week)
GROUP BY ALL
