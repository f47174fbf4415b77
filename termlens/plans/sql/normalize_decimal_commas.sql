WITH parsed AS (
    SELECT courseid, userid, num_week,
           [s_all_avg, s_course_viewed_avg, s_q_attempt_viewed_avg, s_a_course_module_viewed_avg,
            s_a_submission_status_viewed_avg] AS texts,
           list_transform(texts, lambda text:
               CASE WHEN regexp_full_match(text, '[[:space:]]*[+-]?[0-9]+([.,][0-9]+)?[[:space:]]*')
                    THEN replace(text, ',', '.')::DOUBLE END) AS means
    FROM user_logs
)
SELECT courseid, userid, num_week, means[1] AS s_all_avg, means[2] AS s_course_viewed_avg,
       means[3] AS s_q_attempt_viewed_avg, means[4] AS s_a_course_module_viewed_avg,
       means[5] AS s_a_submission_status_viewed_avg,
       (list_count(texts) - list_count(means))::INT AS bad_values
FROM parsed
