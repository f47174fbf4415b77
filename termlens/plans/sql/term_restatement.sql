WITH loaded AS MATERIALIZED (
    SELECT * FROM user_logs
    UNION ALL
    SELECT * EXCLUDE (file_name) FROM ${csv_load_logs}
    WHERE file_name IN (SELECT file_name FROM ${first_start_logs})
), merged AS MATERIALIZED (
    WITH user_logs AS (SELECT * FROM loaded)
    SELECT * EXCLUDE (change_id) FROM ${merge_log_corrections}
), reloaded AS MATERIALIZED (
    SELECT * FROM ${departments_truncate_reload}
), published AS (
    SELECT report, subject, max(figure) AS figure FROM ${semester_report_run} GROUP BY ALL
), restated AS (
    WITH user_logs AS (SELECT * FROM merged), departments AS (SELECT * FROM reloaded)
    SELECT report, subject, max(figure) AS figure FROM ${semester_report_run} GROUP BY ALL
)
SELECT coalesce(p.report, r.report) AS report, coalesce(p.subject, r.subject) AS subject,
       CASE WHEN p.report IS NULL THEN 'added' WHEN r.report IS NULL THEN 'removed' ELSE 'kept' END
           AS status,
       p.figure AS published_figure, r.figure AS restated_figure
FROM published p FULL JOIN restated r
    ON p.report = r.report AND p.subject IS NOT DISTINCT FROM r.subject
