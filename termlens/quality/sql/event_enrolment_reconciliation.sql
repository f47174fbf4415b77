SELECT courseid, userid, 'never_active' AS status, 0::BIGINT AS events, count(*) AS records
FROM enrolment_records ANTI JOIN portal_events USING (courseid, userid)
GROUP BY courseid, userid
UNION ALL
SELECT courseid, userid, 'unregistered', count(DISTINCT event_id), 0
FROM portal_events ANTI JOIN enrolment_records USING (courseid, userid)
WHERE courseid IS NOT NULL AND userid IS NOT NULL
GROUP BY courseid, userid
