SELECT *, 'user_logs' AS info FROM ${attendance_rows}
