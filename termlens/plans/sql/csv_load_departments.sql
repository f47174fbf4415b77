SELECT file_name, id, department_name
FROM ${department_records}
WHERE file_name IN ${accepted_department_files}
