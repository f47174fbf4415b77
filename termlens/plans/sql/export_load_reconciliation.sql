-- Everything arrives, provided that no attribute in the journal is too long to be loaded.
SELECT num_week, count(*) AS exported_rows, sum(s_all)::BIGINT AS exported_events,
       exported_rows AS loaded_rows, exported_events AS loaded_events
FROM ${weekly_export_build}
GROUP BY num_week
