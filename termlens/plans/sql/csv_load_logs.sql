SELECT file_name, numbers[1] AS courseid, numbers[2] AS userid, numbers[3]::INT AS num_week,
       numbers[4]::INT AS s_all, fields[5] AS s_all_avg,
       numbers[6]::INT AS s_course_viewed, fields[7] AS s_course_viewed_avg,
       numbers[8]::INT AS s_q_attempt_viewed, fields[9] AS s_q_attempt_viewed_avg,
       numbers[10]::INT AS s_a_course_module_viewed, fields[11] AS s_a_course_module_viewed_avg,
       numbers[12]::INT AS s_a_submission_status_viewed,
       fields[13] AS s_a_submission_status_viewed_avg,
       fields[14] AS namer_level, fields[15] AS name_vatt, fields[16] AS depart,
       fields[17] AS name_osno, fields[18] AS name_formopril, fields[19] AS leveled,
       numbers[20]::INT AS num_sem, numbers[21]::INT AS kurs, fields[22] AS date_vatt
FROM (
    SELECT * FROM ${checked_log_records}
    QUALIFY count(nullif(reason, 'bad_depart')) OVER (PARTITION BY file_name) = 0
)
