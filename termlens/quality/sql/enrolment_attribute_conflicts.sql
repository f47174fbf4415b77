WITH attributes AS (
    SELECT courseid, userid, namer_level, name_vatt, depart, name_osno, name_formopril, leveled,
           num_sem::VARCHAR AS num_sem, kurs::VARCHAR AS kurs, date_vatt
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
), cells AS (
    UNPIVOT attributes ON COLUMNS(* EXCLUDE (courseid, userid)) INTO NAME attribute VALUE cell
)
SELECT courseid, userid, attribute, count(*) AS value_count,
       string_agg(cell, ' | ' ORDER BY cell) AS value_list
FROM (SELECT DISTINCT * FROM cells)
GROUP BY ALL
HAVING count(*) > 1
