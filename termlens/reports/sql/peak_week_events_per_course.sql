SELECT num_week, courseid, sum(s_all)::BIGINT AS total_events
FROM user_logs
WHERE num_week IN ${peak_week_number}
GROUP BY ALL
