-- The log with its five weekly means read as numbers.
SELECT * EXCLUDE (s_all_avg, s_course_viewed_avg, s_q_attempt_viewed_avg,
                  s_a_course_module_viewed_avg, s_a_submission_status_viewed_avg),
       CASE WHEN regexp_full_match(COLUMNS('^s_.*_avg$'),
                                   '[[:space:]]*[+-]?[0-9]+([.,][0-9]+)?[[:space:]]*')
            THEN CAST(replace(COLUMNS('^s_.*_avg$'), ',', '.') AS DOUBLE) END AS "\0"
FROM user_logs
