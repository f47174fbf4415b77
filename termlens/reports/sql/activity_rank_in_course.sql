SELECT *,
       rank() OVER (PARTITION BY courseid ORDER BY total_events DESC) AS activity_rank,
       cume_dist() OVER (PARTITION BY courseid ORDER BY total_events) AS percentile
FROM (
    SELECT courseid, userid, coalesce(sum(s_all), 0)::BIGINT AS total_events
    FROM user_logs
    WHERE courseid IS NOT NULL AND userid IS NOT NULL
    GROUP BY ALL
)
