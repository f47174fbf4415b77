WITH weekly AS (
    SELECT courseid, userid, num_week, max(s_all) AS s_all
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL AND s_all IS NOT NULL
    GROUP BY ALL
), quartiles AS (
    SELECT courseid, num_week,
           quantile_cont(s_all::DOUBLE, 0.25) AS q1, quantile_cont(s_all::DOUBLE, 0.75) AS q3
    FROM weekly
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT courseid, userid, num_week, s_all, q1, q3
FROM weekly JOIN quartiles USING (courseid, num_week)
WHERE s_all > q3 + 3 * (q3 - q1)
