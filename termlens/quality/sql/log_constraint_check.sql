WITH counts AS (
    SELECT count(*) - count(s_all) AS s_all_null,
           count(CASE WHEN length(COLUMNS('^(.*_avg|name.*|depart|leveled|date_vatt)$')) > 255
                      THEN 1 END) AS "\1_too_long"
    FROM user_logs
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT * FROM ${log_key_violations}
