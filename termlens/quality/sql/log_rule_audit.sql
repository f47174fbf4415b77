WITH counts AS (
    SELECT count(*) FILTER (num_week NOT BETWEEN 1 AND 53) AS bad_week,
           count(*) FILTER (s_all < 0 OR s_course_viewed < 0 OR s_q_attempt_viewed < 0
               OR s_a_course_module_viewed < 0 OR s_a_submission_status_viewed < 0)
               AS negative_counter,
           count(*) FILTER (s_all < list_sum([0, s_course_viewed, s_q_attempt_viewed,
               s_a_course_module_viewed, s_a_submission_status_viewed])) AS total_too_small,
           count(*) FILTER (namer_level NOT IN ('2', '3', '4', '5')) AS unknown_grade,
           count(*) FILTER (name_osno NOT IN ('1', '2')) AS unknown_funding,
           count(*) FILTER (num_sem NOT IN (2 * kurs::BIGINT, 2 * kurs::BIGINT - 1))
               AS semester_mismatch
    FROM user_logs
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT * FROM ${log_key_violations}
