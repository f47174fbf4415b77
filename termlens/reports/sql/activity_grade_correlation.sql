WITH totals AS (
    SELECT id, courseid, userid, counter,
           coalesce(sum(value), 0) AS total,
           max(CASE WHEN namer_level IN ('2', '3', '4', '5') THEN namer_level::INT END) AS grade
    FROM ${matched_logs}
    UNPIVOT INCLUDE NULLS (value FOR counter IN (s_all, s_course_viewed, s_q_attempt_viewed,
        s_a_course_module_viewed, s_a_submission_status_viewed))
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT id, counter, count(*) AS observations,
       CASE WHEN count(*) >= 3 AND count(DISTINCT total) > 1 AND count(DISTINCT grade) > 1
            THEN corr(total, grade) END AS correlation
FROM totals
WHERE grade IS NOT NULL
GROUP BY id, counter
