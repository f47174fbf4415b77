SELECT * FROM ${enriched_user_logs} ORDER BY ALL NULLS LAST LIMIT 10
