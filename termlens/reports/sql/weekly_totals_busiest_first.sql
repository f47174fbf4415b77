SELECT * FROM ${weekly_totals_by_week} ORDER BY total_events DESC NULLS LAST, num_week NULLS LAST
