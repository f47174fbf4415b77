SELECT file_name, count(*) - count(reason) AS stored_rows, count(reason) AS quarantined_rows,
       coalesce(sum(numbers[4]) FILTER (reason IS NULL), 0)::BIGINT AS total_events
FROM ${checked_log_records}
GROUP BY ALL
