-- Every two courses with a student in common: the students in both, and in either.
WITH members AS (
    SELECT courseid, userid, count(*) OVER (PARTITION BY courseid) AS students
    FROM ${enrolment_grades}
)
SELECT a.courseid AS course_a, b.courseid AS course_b, count(*) AS in_both,
       a.students + b.students - count(*) AS in_either
FROM members a JOIN members b ON a.userid = b.userid AND a.courseid < b.courseid
GROUP BY a.courseid, b.courseid, a.students, b.students
