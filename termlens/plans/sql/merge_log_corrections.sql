WITH winners AS (
    SELECT * FROM log_corrections
    WHERE change_kind IN ('upsert', 'delete')
      AND courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY courseid, userid, num_week ORDER BY issued_at DESC, change_id DESC) = 1
)
SELECT * FROM user_logs ANTI JOIN winners USING (courseid, userid, num_week)
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind, issued_at) FROM winners WHERE change_kind = 'upsert'
