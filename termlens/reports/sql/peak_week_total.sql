SELECT *
FROM ${weekly_totals_by_week}
WHERE num_week IS NOT NULL
ORDER BY total_events DESC NULLS LAST, num_week
LIMIT 1
