SELECT courseid, count(*) AS students, count(grade) AS graded, avg(grade) AS avg_grade,
       median(grade::DOUBLE) AS median_grade, avg((grade = 2)::INT) AS fail_share
FROM ${enrolment_grades}
GROUP BY ALL
