WITH RECURSIVE pairs AS (SELECT * FROM ${course_pair_counts} WHERE 10 * in_both >= 3 * in_either),
links AS (
    SELECT course_a AS here, course_b AS there FROM pairs
    UNION ALL
    SELECT course_b, course_a FROM pairs
), reach(courseid, other) AS (
    SELECT DISTINCT courseid, courseid FROM user_logs WHERE courseid IS NOT NULL
    UNION
    SELECT courseid, there FROM reach JOIN links ON here = other
)
SELECT courseid, min(other) AS programme_id, count(*) AS programme_size FROM reach GROUP BY ALL
