WITH names AS (
    SELECT unnest(['courseid', 'userid', 'num_week', 's_all', 's_course_viewed',
                   's_q_attempt_viewed', 's_a_course_module_viewed', 's_a_submission_status_viewed',
                   'num_sem', 'kurs']) AS column_name, true AS is_integer
    UNION ALL
    SELECT unnest(['s_all_avg', 's_course_viewed_avg', 's_q_attempt_viewed_avg',
                   's_a_course_module_viewed_avg', 's_a_submission_status_viewed_avg',
                   'namer_level', 'name_vatt', 'depart', 'name_osno', 'name_formopril', 'leveled',
                   'date_vatt']), false
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM user_logs) ON COLUMNS(*)
    INTO NAME column_name VALUE cell
)
SELECT column_name,
       (SELECT count(*) FROM user_logs) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       min(CASE WHEN is_integer THEN TRY_CAST(cell AS BIGINT) END) AS min_value,
       max(CASE WHEN is_integer THEN TRY_CAST(cell AS BIGINT) END) AS max_value,
       max(CASE WHEN NOT is_integer THEN length(cell) END)::INT AS max_length
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
