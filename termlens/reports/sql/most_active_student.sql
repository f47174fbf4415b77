SELECT userid, sum(s_all)::BIGINT AS total_logs
FROM user_logs
WHERE userid IS NOT NULL
GROUP BY ALL
ORDER BY total_logs DESC NULLS LAST, userid
LIMIT 1
