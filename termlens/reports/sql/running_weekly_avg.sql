SELECT courseid, userid, num_week,
       avg(s_all) OVER so_far AS s_all_avg,
       avg(s_course_viewed) OVER so_far AS s_course_viewed_avg,
       avg(s_q_attempt_viewed) OVER so_far AS s_q_attempt_viewed_avg,
       avg(s_a_course_module_viewed) OVER so_far AS s_a_course_module_viewed_avg,
       avg(s_a_submission_status_viewed) OVER so_far AS s_a_submission_status_viewed_avg
FROM ${weekly_rollup}
WINDOW so_far AS (PARTITION BY courseid, userid ORDER BY num_week)
