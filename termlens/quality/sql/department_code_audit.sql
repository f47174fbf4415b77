SELECT depart, depart_id,
       CASE WHEN depart IS NULL THEN 'missing' WHEN depart_id IS NULL THEN 'unreadable'
            WHEN id IS NULL THEN 'orphan' ELSE 'matched' END AS status,
       count(*) AS row_count, count(DISTINCT courseid) AS course_count
FROM ${keyed_logs} LEFT JOIN departments ON depart_id = id
GROUP BY ALL
