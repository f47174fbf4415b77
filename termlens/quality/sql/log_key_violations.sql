WITH keyed AS (
    SELECT courseid, userid, num_week FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
)
SELECT 'null_key' AS rule, (SELECT count(*) FROM user_logs) - count(*) AS violations FROM keyed
UNION ALL
SELECT 'repeated_key', count(*) - count(DISTINCT (courseid, userid, num_week)) FROM keyed
