WITH teaching AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS courses
    FROM (SELECT DISTINCT id, department_name, courseid FROM ${matched_logs})
    WHERE courseid IS NOT NULL
)
SELECT a.id AS id_a, b.id AS id_b, a.department_name AS name_a, b.department_name AS name_b,
       count(*) AS shared_courses,
       count(*) / (a.courses + b.courses - count(*)) AS overlap
FROM teaching a JOIN teaching b ON a.courseid = b.courseid AND a.id < b.id
GROUP BY a.id, b.id, a.department_name, b.department_name, a.courses, b.courses
