WITH weekly AS (
    SELECT id, num_week,
           coalesce(sum(s_all), 0)::BIGINT AS events,
           count(DISTINCT userid) FILTER (s_all > 0) AS active_students
    FROM ${matched_logs}
    WHERE num_week BETWEEN 1 AND 53
    GROUP BY ALL
)
SELECT this.*,
       this.events - earlier.events AS events_change,
       (sum(this.events) OVER (PARTITION BY this.id ORDER BY this.num_week))::BIGINT
           AS events_so_far
FROM weekly this
LEFT JOIN weekly earlier ON earlier.id = this.id AND earlier.num_week = this.num_week - 1
