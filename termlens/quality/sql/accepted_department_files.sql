SELECT file_name FROM ${department_constraint_check} GROUP BY file_name HAVING sum(violations) = 0
