SELECT courseid, userid, * EXCLUDE (courseid, userid)
FROM enrolment_records
QUALIFY row_number() OVER (
    PARTITION BY courseid, userid ORDER BY effective_at DESC, record_id DESC) = 1
