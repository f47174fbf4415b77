SELECT id, department_name
FROM ${department_records}
WHERE file_name = (SELECT max(file_name) FROM ${accepted_department_files})
