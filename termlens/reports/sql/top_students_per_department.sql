SELECT id, department_name,
       (row_number() OVER (PARTITION BY id ORDER BY sum(s_all) DESC, userid))::INT AS place,
       userid, sum(s_all)::BIGINT AS total_logs
FROM ${matched_logs}
WHERE userid IS NOT NULL AND s_all IS NOT NULL
GROUP BY id, department_name, userid
QUALIFY place <= 10
