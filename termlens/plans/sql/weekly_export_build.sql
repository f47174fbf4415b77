WITH grid AS (
    SELECT * EXCLUDE (record_id, effective_at), unnest(range(6, 26))::INT AS num_week
    FROM ${stream_enrolment_upsert}
), counted AS (
    SELECT grid.*, coalesce(COLUMNS('^s_.*'), 0)::INT AS "\0"
    FROM grid LEFT JOIN ${weekly_rollup} USING (courseid, userid, num_week)
), rounded AS (
    -- Ten-thousandths, with halves going up.
    SELECT *,
           ((sum(COLUMNS('^s_.*')) OVER so_far * 20000 + num_week - 5) // (2 * (num_week - 5)))
               ::BIGINT AS "\0_units"
    FROM counted
    WINDOW so_far AS (PARTITION BY courseid, userid ORDER BY num_week)
), written AS (
    SELECT *,
           replace(regexp_replace((COLUMNS('^(.*)_units$') * 0.0001)::VARCHAR,
                                  '\.0000$|0{1,3}$', ''), '.', ',') AS "\1_avg"
    FROM rounded
)
SELECT courseid, userid, num_week, s_all, s_all_avg, s_course_viewed, s_course_viewed_avg,
       s_q_attempt_viewed, s_q_attempt_viewed_avg,
       s_a_course_module_viewed, s_a_course_module_viewed_avg,
       s_a_submission_status_viewed, s_a_submission_status_viewed_avg,
       namer_level, name_vatt, depart, name_osno, name_formopril, leveled, num_sem, kurs, date_vatt
FROM written
