WITH logs AS (
    SELECT * FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week BETWEEN 1 AND 53
), weeks AS (
    SELECT courseid, unnest(generate_series(min(num_week), max(num_week)))::INT AS week
    FROM logs
    GROUP BY courseid
)
SELECT courseid, week AS num_week,
       count(DISTINCT userid) AS enrolled,
       count(DISTINCT userid) FILTER (s_all > 0 AND logs.num_week = week) AS active,
       count(DISTINCT userid) FILTER (s_all > 0 AND logs.num_week >= week) AS retained,
       retained / enrolled AS retention
FROM weeks JOIN logs USING (courseid)
GROUP BY courseid, week
