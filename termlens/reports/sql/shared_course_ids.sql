SELECT courseid
FROM (SELECT DISTINCT courseid, depart_id FROM ${keyed_logs})
GROUP BY courseid
HAVING count(depart_id) > 1
