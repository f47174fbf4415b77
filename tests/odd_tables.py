"""Generate a small synthetic test dataset with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are frequent.
"""

import random
from datetime import datetime, timedelta

from termlens import schema
from tests.support import format_csv_field, make_csv_records, make_log_record

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

DEPARTMENTS = {
    -3: "",
    1: "Альфа",
    2: "Beta",
    4: "Beta",
    5: "beta ",
    7: 'Центр "Север", филиал',
    8: "Idle",
    9: "😀",
    10: "Ａ",
    LONG_MAX: "я" * 255,
}
COURSES = [None, -1, 0, 10, 10, 10, 10, 11, 12, 13, 2**40]
STUDENTS = [None, -5, 0, 2**41, *range(1, 18)]
WEEKS = [None, -1, 0, 1, 2, 25, 52, 53, 54, 64, 99, *list(range(6, 13)) * 4]
COUNTS = [None, -1, 1, 1, 2, 3, 8, 500, *[0] * 9]
MEAN_STRINGS = [
    *[None, "", "0", "1,5", "1.5", " 2 ", "\t-0,25\n", "+3", "007,50", "\x0b4\x0c"],
    *[
        "1,2,3",
        "NaN",
        "Infinity",
        "1e3",
        "1 204,5",
        ",5",
        "5,",
        "1d",
        "١",
        "\x011",
        "1\u00a0",
    ],
]
INTEGER_CODES = [
    None,
    "01",
    " 1",
    "+2",
    "\t7\n",
    *map(str, [-3, 1, 2, 4, 5, 9, 10, 99, LONG_MAX]),
]
NON_INTEGER_CODES = [
    "",
    " ",
    "7.0",
    "7.",
    "x",
    "1 2",
    "+",
    "--1",
    "\x007",
    "7\x7f",
    "٧",
    str(2**63),
]
ATTRIBUTE_VALUES = {
    "namer_level": [None, "2", "3", "4", "5", " 5", "4.0", "0", "", "зачтено"],
    "name_vatt": [
        None,
        "",
        " ",
        'a "b", c',
        '"',
        "a\nb",
        "a\r\nb",
        "\\",
        '\\"',
        "NULL",
        "😀" * 255,
    ],
    "depart": INTEGER_CODES * 2 + NON_INTEGER_CODES,
    "name_osno": [None, "1", "1", "2", "2", "3", "2 ", "", "бюджет"],
    "name_formopril": [None, "1", "2", "3"],
    "leveled": [None, "1", "2"],
    "num_sem": [None, 1, 2, 3, 10, -INT_MAX],
    "kurs": [None, 1, 2, INT_MAX],
    "date_vatt": [
        *[
            None,
            "",
            "11.06.2025",
            "2025-06-02",
            "29.02.2024",
            "30.12.2024",
            "2021-01-03",
        ],
        *["29.02.2025", "31.06.2025", "2025-13-01", "1.6.2025", "11.06.2025 ", "2025"],
        "00.00.0000",
    ],
}
EVENT_NAMES = [
    *list(schema.EVENT_NAME_BY_COUNTER.values()) * 2,
    None,
    "",
    "Course_Viewed",
    "file_opened",
]
# A year boundary in week 53, midnight on a Monday, and the European spring DST transition.
BASE_TIMESTAMPS = [
    datetime(2020, 12, 31, 23, 30),
    datetime(2026, 3, 9),
    datetime(2026, 3, 29, 1, 30),
]
MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
EVENT_GAPS = [
    timedelta(0),
    MICROSECOND,
    timedelta(seconds=1.5),
    HALF_HOUR,
    HALF_HOUR + MICROSECOND,
]
INACTIVITY_GAPS = [
    timedelta(days=3),
    timedelta(days=14),
    timedelta(days=14) + MICROSECOND,
]
DELIVERY_DELAYS = [
    timedelta(0),
    timedelta(seconds=-2),
    timedelta(days=10) - MICROSECOND,
    timedelta(days=10),
]

INVALID_LOG_RECORDS = [
    "",
    "1,2",
    make_log_record() + ",",
    make_log_record(name_vatt='"cut'),
    make_log_record(name_vatt='a"b'),
    make_log_record(name_vatt='"a" '),
    make_log_record(name_vatt="a\nb"),
    make_log_record(date_vatt="x\r"),
    make_log_record(date_vatt="x\n"),
    make_log_record(courseid=LONG_MAX + 1),
    make_log_record(s_all=INT_MAX + 1),
    make_log_record(s_all='""'),
    make_log_record(num_week="7.0", name_vatt="x" * 256),
    make_log_record(name_vatt="x" * 256, kurs="x"),
    make_log_record(name_vatt='"' + '""' * 12_000 + '"'),
    make_log_record(depart="x", kurs="x"),
    make_log_record(depart="7.0"),
    make_log_record(depart='""'),
]
VALID_LOG_RECORDS = [
    make_log_record(),
    make_log_record(
        courseid=-LONG_MAX - 1, userid='" +07\n"', s_all=INT_MAX, depart='" 1"'
    ),
    make_log_record(
        num_week="0" * 300, name_vatt='"' + '""' * 255 + '"', leveled="#\0", depart=99
    ),
]
DEPARTMENT_SNAPSHOTS = {
    "a.csv": ["1,Old"],
    "b.csv": [],
    "c.csv": ["01,Альфа", ' 2 ,"Be\nta"', '"4",Beta', '6,""', "+99," + "я" * 255],
    "d.csv": ["7,A", "07,B", " 7,", ",C", ",", "x,D", '"",E', "8," + "я" * 256],
    "e.csv": ["1", "1,A,B", '1,"A', "1,A", "", f"{LONG_MAX + 1},F"],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every portal table, keyed by table name."""
    rng = random.Random(seed)
    logs = _generate_logs(rng)
    return {
        "user_logs": logs,
        "departments": [
            {"id": key, "department_name": name} for key, name in DEPARTMENTS.items()
        ],
        "log_csv_records": _generate_log_csv_records(rng, logs),
        "department_csv_records": make_csv_records(DEPARTMENT_SNAPSHOTS),
        "log_corrections": _generate_corrections(rng, logs),
        "portal_events": _generate_events(rng),
        "enrolment_records": _generate_enrolment_records(rng),
    }


def _generate_attributes(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in ATTRIBUTE_VALUES.items()}


def _generate_activity(rng: random.Random) -> dict:
    counts = {name: rng.choice(COUNTS) for name in schema.COUNTER_COLUMNS}
    return counts | {name: rng.choice(MEAN_STRINGS) for name in schema.MEAN_COLUMNS}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_logs(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(130):
        enrolment = {"courseid": rng.choice(COURSES), "userid": rng.choice(STUDENTS)}
        base_attributes = _generate_attributes(rng)
        for week in rng.choices(WEEKS, k=rng.randint(1, 18)):
            attributes = (
                base_attributes if rng.random() < 0.9 else _generate_attributes(rng)
            )
            rows.append(
                enrolment | {"num_week": week} | _generate_activity(rng) | attributes
            )
    max_counts = dict.fromkeys(schema.COUNTER_COLUMNS, INT_MAX)
    rows.append({"courseid": 10, "userid": 1, "num_week": 7} | max_counts)
    rows += [
        {},
        {"courseid": 77},
        {"userid": 77},
        {"courseid": 78, "userid": 78, "num_week": 30},
    ]
    return _with_duplicates(rng, rows)


def _generate_log_csv_records(rng: random.Random, logs: list[dict]) -> list[dict]:
    def sample_records(count: int) -> list[str]:
        rows = rng.sample(
            [row for row in logs if row.get("depart") in INTEGER_CODES], count
        )
        return [
            make_log_record(**{name: format_csv_field(row[name]) for name in row})
            for row in rows
        ]

    valid_records = sample_records(150) + VALID_LOG_RECORDS * 2
    files = {
        "sound.csv": valid_records,
        "копия +1%.csv": valid_records,
        "header.csv": [],
    }
    for index, record in enumerate(INVALID_LOG_RECORDS):
        files[f"faulty{index}.csv"] = [*sample_records(2), record, *sample_records(1)]
    return make_csv_records(files)


def _generate_corrections(rng: random.Random, logs: list[dict]) -> list[dict]:
    keys = [
        {name: row.get(name) for name in schema.LOG_KEY} for row in rng.sample(logs, 40)
    ]
    keys.append({"courseid": 10, "userid": 1, "num_week": 26})
    rows = [
        {
            "change_id": change_id,
            "change_kind": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "DELETE", None]
            ),
            "issued_at": rng.choice(BASE_TIMESTAMPS),
        }
        | rng.choice(keys)
        | _generate_activity(rng)
        | _generate_attributes(rng)
        for change_id in range(120)
    ]
    return _with_duplicates(rng, rows)


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(70):
        student = rng.choice(STUDENTS)
        course = rng.choice(COURSES)
        event_time = rng.choice(BASE_TIMESTAMPS)
        for _ in range(rng.randint(1, 20)):
            rows.append(
                {
                    "userid": student,
                    "courseid": course if rng.random() < 0.8 else rng.choice(COURSES),
                    "event_name": rng.choice(EVENT_NAMES),
                    "occurred_at": event_time if rng.random() < 0.97 else None,
                    "received_at": event_time + rng.choice(DELIVERY_DELAYS),
                    "detail": rng.choice([None, "x"]),
                }
            )
            event_time += rng.choice(EVENT_GAPS * 3 + INACTIVITY_GAPS)
    rng.shuffle(rows)
    return _with_duplicates(
        rng, [row | {"event_id": event_id} for event_id, row in enumerate(rows)]
    )


def _generate_enrolment_records(rng: random.Random) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "courseid": rng.choice(COURSES[1:]),
            "userid": rng.choice(STUDENTS[1:8]),
            "effective_at": rng.choice(BASE_TIMESTAMPS)
            + rng.choice(EVENT_GAPS + INACTIVITY_GAPS),
        }
        | _generate_attributes(rng)
        | {
            "namer_level": rng.choice([None, None, "", "5"]),
            "name_osno": rng.choice([None, "1"]),
        }
        for record_id in rng.sample(range(1000), 300)
    ]
