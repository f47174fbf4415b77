SELECT department_name, count(*) AS row_count FROM ${enriched_user_logs} GROUP BY ALL
