SELECT courseid, userid, num_week, max(s_all) AS s_all, count(*) AS copies,
       count(DISTINCT user_logs) AS versions
FROM user_logs
WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
GROUP BY courseid, userid, num_week
