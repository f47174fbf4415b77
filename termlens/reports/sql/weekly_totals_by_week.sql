SELECT num_week, sum(s_all)::BIGINT AS total_events
FROM user_logs
GROUP BY ALL
ORDER BY num_week NULLS LAST
