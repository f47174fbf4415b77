-- The field values of every CSV record of both kinds; null where the quoting is broken.
SELECT kind, file_name, record_no,
       CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
            THEN list_transform(
                regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
                lambda field: CASE WHEN starts_with(field, '"')
                                   THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                                   ELSE nullif(field, '') END)
       END AS fields
FROM (
    SELECT 'log' AS kind, * FROM log_csv_records
    UNION ALL
    SELECT 'department', * FROM department_csv_records
)
WHERE record_no <> 1
