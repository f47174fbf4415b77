-- The log with its department code read as an integer.
SELECT *,
       CASE WHEN regexp_full_match(depart, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
            THEN TRY_CAST(depart AS BIGINT) END AS depart_id
FROM user_logs
