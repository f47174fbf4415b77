-- The file and department key of every row that a first start stores.
SELECT file_name, numbers[16] AS depart_id
FROM ${checked_log_records}
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
