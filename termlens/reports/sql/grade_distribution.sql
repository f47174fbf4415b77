SELECT namer_level, count(userid) AS student_count
FROM (SELECT DISTINCT namer_level, userid FROM user_logs)
WHERE namer_level IN ('2', '3', '4', '5')
GROUP BY ALL
