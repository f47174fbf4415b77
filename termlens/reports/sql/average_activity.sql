SELECT avg(s_all_avg) AS average_activity FROM ${numeric_logs}
