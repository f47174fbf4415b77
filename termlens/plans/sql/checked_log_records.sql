-- Every log record with its fields and its first fault, if it has one.
WITH parsed AS (
    SELECT *,
           ['courseid', 'userid', 'num_week', 's_all', 's_all_avg',
            's_course_viewed', 's_course_viewed_avg',
            's_q_attempt_viewed', 's_q_attempt_viewed_avg',
            's_a_course_module_viewed', 's_a_course_module_viewed_avg',
            's_a_submission_status_viewed', 's_a_submission_status_viewed_avg',
            'namer_level', 'name_vatt', 'depart', 'name_osno', 'name_formopril', 'leveled',
            'num_sem', 'kurs', 'date_vatt'] AS names,
           [1, 2] AS wide_integers,
           [3, 4, 6, 8, 10, 12, 20, 21] AS narrow_integers,
           list_transform(fields, lambda field:
               CASE WHEN regexp_full_match(field, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
                    THEN TRY_CAST(field AS BIGINT) END) AS numbers
    FROM ${csv_fields}
    WHERE kind = 'log'
), located AS (
    SELECT *, list_filter(range(1, 23), lambda i: fields[i] IS NOT NULL AND
        CASE WHEN i IN wide_integers THEN numbers[i] IS NULL
             WHEN i IN narrow_integers THEN TRY_CAST(numbers[i] AS INT) IS NULL
             ELSE length(fields[i]) > 255 END)[1] AS faulty
    FROM parsed
)
SELECT file_name, record_no, fields, numbers,
       CASE WHEN len(fields) IS DISTINCT FROM 22 THEN 'malformed'
            WHEN list_contains(wide_integers || narrow_integers, faulty) THEN 'not_integer'
            WHEN faulty IS NOT NULL THEN 'too_long'
            WHEN fields[16] IS NOT NULL AND numbers[16] IS NULL THEN 'bad_depart' END AS reason,
       CASE reason WHEN 'malformed' THEN NULL WHEN 'bad_depart' THEN 'depart'
            ELSE names[faulty] END AS column_name
FROM located
