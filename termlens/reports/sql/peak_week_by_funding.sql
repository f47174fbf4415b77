SELECT CASE name_osno WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE name_osno END
           AS name_osno,
       num_week AS week_number, avg_s_all, avg_s_course_viewed, avg_s_q_attempt_viewed
FROM ${weekly_means_by_funding}
WHERE num_week IN ${peak_week_number}
