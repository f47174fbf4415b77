WITH states AS (
    SELECT * FROM enrolment_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY courseid, userid, effective_at)
), changes AS (
    SELECT * FROM states
    WINDOW journal AS (PARTITION BY courseid, userid ORDER BY effective_at)
    QUALIFY row_number() OVER journal = 1
         OR namer_level IS DISTINCT FROM lag(namer_level) OVER journal
         OR name_osno IS DISTINCT FROM lag(name_osno) OVER journal
)
SELECT courseid, userid, (row_number() OVER periods)::INT AS version, namer_level, name_osno,
       effective_at AS valid_from, lead(effective_at) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY courseid, userid ORDER BY effective_at)
