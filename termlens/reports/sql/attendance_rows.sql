SELECT userid, courseid, num_week AS week_number FROM user_logs
