WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, sound, id ORDER BY record_no) AS nth
    FROM ${department_records}
), counts AS (
    SELECT file_name,
           count(*) FILTER (NOT sound) AS malformed,
           count(*) FILTER (sound AND id_text IS NULL) AS id_null,
           count(*) FILTER (sound AND id_text IS NOT NULL AND id IS NULL) AS id_not_integer,
           count(*) FILTER (sound AND id IS NOT NULL AND nth > 1) AS id_repeated,
           count(*) FILTER (sound AND department_name IS NULL) AS name_null,
           count(*) FILTER (sound AND length(department_name) > 255) AS name_too_long
    FROM (SELECT DISTINCT file_name FROM department_csv_records) LEFT JOIN records USING (file_name)
    GROUP BY ALL
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE file_name) INTO NAME rule VALUE violations)
