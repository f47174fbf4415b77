WITH weekly AS (
    SELECT courseid, userid, num_week, max(s_all) AS activity
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week BETWEEN 1 AND 53
    GROUP BY ALL
), silent AS (
    SELECT *, num_week - row_number() OVER (PARTITION BY courseid, userid ORDER BY num_week) AS run
    FROM weekly
    WHERE activity = 0
), runs AS (
    SELECT courseid, userid, min(num_week) AS first_week, max(num_week) AS last_week,
           count(*)::INT AS weeks
    FROM silent
    GROUP BY courseid, userid, run
)
SELECT *, EXISTS (
    SELECT 1 FROM weekly
    WHERE courseid = runs.courseid AND userid = runs.userid
      AND num_week > last_week AND activity > 0
) AS came_back
FROM runs
WHERE weeks >= 3
