SELECT COLUMNS('_avg$') FROM ${numeric_logs} ORDER BY ALL NULLS LAST LIMIT 10
