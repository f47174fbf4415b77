"""Schemas of the portal's tables and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_LENGTH = 255

# Inclusive (first, last) week ranges.
YEAR_WEEK_RANGE = (1, 53)
TERM_WEEK_RANGE = (6, 25)

# An enrolment is one student in one course. The log's intended grain is one row per LOG_KEY.
ENROLMENT_KEY = ["courseid", "userid"]
LOG_KEY = [*ENROLMENT_KEY, "num_week"]

# Maps each counter column to its portal event name. The total, s_all, counts all events.
EVENT_NAME_BY_COUNTER = {
    "s_course_viewed": "course_viewed",
    "s_q_attempt_viewed": "q_attempt_viewed",
    "s_a_course_module_viewed": "a_course_module_viewed",
    "s_a_submission_status_viewed": "a_submission_status_viewed",
}
COUNTER_COLUMNS = ["s_all", *EVENT_NAME_BY_COUNTER]

# Maps each counter to the column holding its running weekly mean.
MEAN_COLUMN_BY_COUNTER = {counter: f"{counter}_avg" for counter in COUNTER_COLUMNS}
MEAN_COLUMNS = list(MEAN_COLUMN_BY_COUNTER.values())

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


_ACTIVITY_FIELDS = [
    field
    for counter, mean in MEAN_COLUMN_BY_COUNTER.items()
    for field in _build_fields(**{counter: _INT, mean: _TEXT})
]
_ATTRIBUTE_FIELDS = _build_fields(
    namer_level=_TEXT,  # final grade
    name_vatt=_TEXT,  # assessment type
    depart=_TEXT,  # department code
    name_osno=_TEXT,  # funding code
    name_formopril=_TEXT,  # mode of study
    leveled=_TEXT,  # degree level (bachelor or master)
    num_sem=_INT,  # semester
    kurs=_INT,  # year of study
    date_vatt=_TEXT,  # assessment date
)
ATTRIBUTE_COLUMNS = [field.name for field in _ATTRIBUTE_FIELDS]

# Field order matches the CSV export.
USER_LOGS = StructType(
    _build_fields(courseid=_ID, userid=_ID, num_week=_INT)
    + _ACTIVITY_FIELDS
    + _ATTRIBUTE_FIELDS
)
LOG_COLUMNS = USER_LOGS.fieldNames()

DEPARTMENTS = StructType(_build_fields(id=_ID, department_name=_TEXT))

CSV_RECORDS = StructType(
    _build_fields(file_name=_TEXT, record_no=_ID, record_text=_TEXT)
)

LOG_CORRECTIONS = StructType(
    _build_fields(change_id=_ID, change_kind=_TEXT, issued_at=_TIME) + USER_LOGS.fields
)

PORTAL_EVENTS = StructType(
    _build_fields(
        event_id=_ID,
        userid=_ID,
        courseid=_ID,
        event_name=_TEXT,
        occurred_at=_TIME,
        received_at=_TIME,
        detail=_TEXT,
    )
)

ENROLMENT_RECORDS = StructType(
    _build_fields(record_id=_ID, courseid=_ID, userid=_ID)
    + _ATTRIBUTE_FIELDS
    + _build_fields(effective_at=_TIME)
)

TABLE_SCHEMAS = {
    "user_logs": USER_LOGS,
    "departments": DEPARTMENTS,
    "log_csv_records": CSV_RECORDS,
    "department_csv_records": CSV_RECORDS,
    "log_corrections": LOG_CORRECTIONS,
    "portal_events": PORTAL_EVENTS,
    "enrolment_records": ENROLMENT_RECORDS,
}
