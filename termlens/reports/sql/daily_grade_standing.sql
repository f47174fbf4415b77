WITH changes AS (
    SELECT effective_at::DATE AS day, namer_level AS after,
           lag(namer_level) OVER (PARTITION BY courseid, userid ORDER BY effective_at) AS before
    FROM (
        SELECT * FROM enrolment_records
        QUALIFY record_id = max(record_id) OVER (PARTITION BY courseid, userid, effective_at)
    )
    QUALIFY before IS DISTINCT FROM after
), days AS (
    SELECT DISTINCT day, unnest(['2', '3', '4', '5']) AS namer_level
    FROM changes
    WHERE before IN ('2', '3', '4', '5') OR after IN ('2', '3', '4', '5')
)
SELECT namer_level, days.day,
       count(*) FILTER (changes.day = days.day AND after = namer_level) AS given,
       count(*) FILTER (changes.day = days.day AND before = namer_level) AS taken_back,
       count(*) FILTER (after = namer_level) - count(*) FILTER (before = namer_level) AS enrolments
FROM days JOIN changes ON changes.day <= days.day
GROUP BY ALL
