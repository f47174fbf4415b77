SELECT department_name, num_week, count(*) AS row_count, sum(s_all)::BIGINT AS total_events,
       avg(s_all) AS avg_events
FROM ${keyed_logs} LEFT JOIN departments ON depart_id = id
GROUP BY ALL
