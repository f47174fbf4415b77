SELECT courseid, userid, num_week, count(*) AS s_all,
       count(*) FILTER (event_name = 'course_viewed') AS s_course_viewed,
       count(*) FILTER (event_name = 'q_attempt_viewed') AS s_q_attempt_viewed,
       count(*) FILTER (event_name = 'a_course_module_viewed') AS s_a_course_module_viewed,
       count(*) FILTER (event_name = 'a_submission_status_viewed') AS s_a_submission_status_viewed
FROM ${unique_events}
WHERE courseid IS NOT NULL AND userid IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY ALL
