SELECT courseid, userid, occurred_at AS last_seen, occurred_at + INTERVAL 14 DAY AS alert_at,
       lead(occurred_at) OVER (PARTITION BY courseid, userid ORDER BY occurred_at) AS returned_at
FROM (SELECT DISTINCT courseid, userid, occurred_at FROM portal_events)
WHERE courseid IS NOT NULL AND userid IS NOT NULL AND occurred_at IS NOT NULL
QUALIFY coalesce(returned_at, max(occurred_at) OVER ()) > alert_at
