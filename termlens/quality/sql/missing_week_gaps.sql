WITH present AS (
    SELECT DISTINCT courseid, userid, num_week FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week BETWEEN 1 AND 53
), between_weeks AS (
    SELECT courseid, userid, num_week + 1 AS first_week,
           lead(num_week) OVER (PARTITION BY courseid, userid ORDER BY num_week) - 1 AS last_week
    FROM present
)
SELECT *, last_week - first_week + 1 AS weeks FROM between_weeks WHERE last_week >= first_week
