SELECT file_name, record_no, coalesce(len(fields) = 2, false) AS sound,
       fields[1] AS id_text,
       CASE WHEN regexp_full_match(fields[1], '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN TRY_CAST(fields[1] AS BIGINT) END AS id,
       fields[2] AS department_name
FROM ${csv_fields}
WHERE kind = 'department'
