WITH actions AS (
    SELECT * FROM portal_events
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND occurred_at IS NOT NULL
), course AS (
    SELECT *, min(occurred_at) FILTER (event_name = 'course_viewed')
              OVER (PARTITION BY courseid, userid) AS at_course
    FROM actions
), module AS (
    SELECT *, min(occurred_at)
              FILTER (event_name = 'a_course_module_viewed' AND occurred_at > at_course)
              OVER (PARTITION BY courseid, userid) AS at_module
    FROM course
), quiz AS (
    SELECT *, min(occurred_at) FILTER (event_name = 'q_attempt_viewed' AND occurred_at > at_module)
              OVER (PARTITION BY courseid, userid) AS at_quiz
    FROM module
)
SELECT courseid, count(DISTINCT userid) AS students,
       count(DISTINCT userid) FILTER (at_course IS NOT NULL) AS opened_course,
       count(DISTINCT userid) FILTER (at_module IS NOT NULL) AS opened_module,
       count(DISTINCT userid) FILTER (at_quiz IS NOT NULL) AS opened_quiz,
       count(DISTINCT userid)
           FILTER (event_name = 'a_submission_status_viewed' AND occurred_at > at_quiz) AS submitted
FROM quiz
GROUP BY ALL
