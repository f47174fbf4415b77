SELECT file_name, min(file_name) OVER (PARTITION BY content) AS copy_of, len(content) AS records
FROM (
    SELECT file_name, list(record_text ORDER BY record_text) AS content
    FROM log_csv_records
    WHERE record_no <> 1
    GROUP BY file_name
)
QUALIFY file_name <> copy_of
