WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_vatt, '\d\d\.\d\d\.\d{4}')
                THEN try_strptime(date_vatt, '%d.%m.%Y')
                WHEN regexp_full_match(date_vatt, '\d{4}-\d\d-\d\d')
                THEN try_strptime(date_vatt, '%Y-%m-%d') END AS assessed
    FROM user_logs
    WHERE num_week BETWEEN 1 AND 53
)
SELECT (week(assessed) - num_week)::INT AS weeks_before, name_osno, count(*) AS row_count,
       avg(s_all) AS avg_s_all,
       avg(s_course_viewed) AS avg_s_course_viewed,
       avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed
FROM dated
WHERE year(assessed) >= 1
GROUP BY ALL
