SELECT courseid, userid,
       max(CASE WHEN namer_level IN ('2', '3', '4', '5') THEN namer_level::INT END) AS grade
FROM user_logs
WHERE courseid IS NOT NULL AND userid IS NOT NULL
GROUP BY courseid, userid
