SELECT * FROM ${latest_department_edition}
UNION ALL
SELECT * FROM departments WHERE NOT EXISTS ${accepted_department_files}
