WITH cells AS (
    SELECT courseid, userid, num_week,
           unnest(['s_all', 's_course_viewed', 's_q_attempt_viewed', 's_a_course_module_viewed',
                   's_a_submission_status_viewed']) AS counter,
           unnest([s_all, s_course_viewed, s_q_attempt_viewed, s_a_course_module_viewed,
                   s_a_submission_status_viewed]) AS counted,
           unnest([s_all_avg, s_course_viewed_avg, s_q_attempt_viewed_avg,
                   s_a_course_module_viewed_avg, s_a_submission_status_viewed_avg]) AS supplied
    FROM ${numeric_logs}
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week BETWEEN 1 AND 53
), means AS (
    SELECT courseid, userid, num_week, counter,
           avg(max(counted)) OVER (PARTITION BY courseid, userid, counter ORDER BY num_week)
               AS expected
    FROM cells
    GROUP BY courseid, userid, num_week, counter
)
SELECT courseid, userid, num_week, counter, supplied, expected
FROM cells JOIN means USING (courseid, userid, num_week, counter)
WHERE abs(supplied - expected) > 0.001
