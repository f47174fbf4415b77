WITH gaps AS (
    SELECT *,
           epoch_us(lead(occurred_at) OVER (PARTITION BY userid ORDER BY occurred_at, event_id))
               - epoch_us(occurred_at) AS gap
    FROM ${unique_events}
    WHERE userid IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT courseid, userid, num_week, count(*) AS events,
       sum(CASE WHEN gap <= 1800000000 THEN gap ELSE 0 END) / 1e6 AS seconds
FROM gaps
WHERE courseid IS NOT NULL
GROUP BY ALL
