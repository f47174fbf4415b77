WITH marked AS (
    SELECT *,
           occurred_at > lag(occurred_at) OVER (PARTITION BY userid ORDER BY occurred_at)
               + INTERVAL 30 MINUTE AS starts_session
    FROM ${unique_events}
    WHERE userid IS NOT NULL AND occurred_at IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (starts_session) OVER (PARTITION BY userid ORDER BY occurred_at) AS nth
    FROM marked
)
SELECT userid, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*) AS events, count(DISTINCT courseid) AS courses
FROM numbered
GROUP BY userid, nth
