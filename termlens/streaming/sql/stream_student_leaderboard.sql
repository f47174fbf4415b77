SELECT num_week,
       (row_number() OVER (PARTITION BY num_week ORDER BY count(*) DESC, userid))::INT AS place,
       userid, count(*) AS total_logs
FROM ${unique_events}
WHERE userid IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY num_week, userid
QUALIFY place <= 10
