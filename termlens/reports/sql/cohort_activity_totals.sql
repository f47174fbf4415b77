SELECT grouping(name_osno, name_formopril, leveled, kurs)::INT AS rolled_up,
       name_osno, name_formopril, leveled, kurs,
       count(*) AS row_count, count(DISTINCT userid) AS student_count,
       sum(s_all)::BIGINT AS total_events, avg(s_all) AS avg_events
FROM user_logs
GROUP BY CUBE (name_osno, name_formopril, leveled, kurs)
HAVING count(*) > 0
