"""Term report tests on a nine-row dataset, checking hand-calculated results and row order."""

from decimal import Decimal

import pytest

from termlens.operators.logs import with_depart_id
from termlens.reports import extracts, queries, term
from tests.support import assert_same_rows, make_df, rows_of, write_tables

COLUMNS = (
    "courseid userid num_week s_all s_all_avg s_course_viewed s_q_attempt_viewed "
    "namer_level depart name_osno"
).split()
LOGS = [
    dict(zip(COLUMNS, row))
    for row in [
        (10, 1, 6, 10, "10", 2, 1, "5", "1", "1"),
        (10, 1, 7, 31, "20,5", 4, 3, "5", "1", "1"),
        (10, 2, 7, 20, "20", 6, 0, "2", "2", "2"),
        (10, 3, 7, 5, "2,5", 1, None, "4", "3", "2"),
        (20, 1, 6, 4, "4", 1, 0, "4", "01", "1"),
        (20, 4, 7, 45, "45", 9, 2, "5", "99", "3"),
        (30, 2, 6, 6, "6", 2, 2, "2", "2", "2"),
        (30, 5, 6, 0, "0", 0, 0, "n/a", "4", "1"),
        (40, 6, 8, None, "NaN"),
    ]
]
DEPARTMENTS = [
    {"id": key, "department_name": name}
    for key, name in enumerate(["Alpha", "Beta", "Gamma", "Beta", "Unused"], start=1)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"), user_logs=LOGS, departments=DEPARTMENTS
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (extracts.load_audit, [("Departments loaded:", 5), ("User logs updated:", 8)]),
        (queries.average_activity, [(13.5,)]),
        (queries.department_count, [(6,)]),
        (queries.courses_per_department, [("Alpha", 2), ("Beta", 2), ("Gamma", 1)]),
        (queries.shared_course_count, [(3,)]),
        (queries.shared_course_departments, [(10, "Alpha, Beta, Gamma"), (30, "Beta")]),
        (queries.grade_distribution, [("2", 1), ("4", 2), ("5", 2)]),
        (queries.most_active_student, [(1, 45)]),
        (
            queries.weekly_average_events,
            [(6, 5.0, Decimal("5.00")), (7, 25.25, Decimal("25.25")), (8, None, None)],
        ),
        (queries.top_department_excellent, [("Alpha", 1)]),
        (queries.top_department_failing, [("Beta", 1)]),
        (queries.most_shared_course_grade, [(10, 3, 11 / 3)]),
        (extracts.weekly_totals_by_week, [(6, 20), (7, 101), (8, None)]),
        (extracts.weekly_totals_busiest_first, [(7, 101), (6, 20), (8, None)]),
    ],
)
def test_returns_expected_rows_in_order(spark, data_dir, query, expected):
    assert rows_of(query(spark, data_dir)) == expected


def test_peak_week_preserves_unknown_funding_code(spark, data_dir):
    assert_same_rows(
        rows_of(queries.peak_week_by_funding(spark, data_dir)),
        [
            ("бюджет", 7, 31.0, 4.0, 3.0),
            ("контракт", 7, 12.5, 3.5, 0.0),
            ("3", 7, 45.0, 9.0, 2.0),
        ],
    )


def test_course_without_department_codes_has_zero_departments(spark, data_dir):
    counts = dict(rows_of(queries.departments_per_course(spark, data_dir)))
    assert counts == {10: 3, 20: 2, 30: 2, 40: 0}


def test_enriched_view_replaces_existing_view_and_keeps_unmatched_rows(spark, data_dir):
    spark.range(1).createOrReplaceTempView(term.ENRICHED_VIEW)
    queries.enriched_user_logs(spark, data_dir)
    names = [row.department_name for row in spark.table(term.ENRICHED_VIEW).collect()]
    assert (len(names), names.count(None)) == (9, 2)


def test_unparseable_means_are_logged(spark, data_dir, caplog):
    queries.average_activity(spark, data_dir)
    assert "1 unreadable values" in caplog.text


def test_peak_week_ranks_null_totals_last(spark):
    null_row = {"num_week": 3}
    negative_row = {"num_week": 9, "s_all": -1}
    assert rows_of(
        term.find_peak_week(make_df(spark, "user_logs", [null_row, negative_row]))
    ) == [(9, -1)]
    assert rows_of(
        term.find_peak_week(make_df(spark, "user_logs", [null_row, {"s_all": 5}]))
    ) == [(3, None)]


def test_reports_accept_logs_with_precomputed_join_key(spark):
    logs = make_df(spark, "user_logs", LOGS)
    departments = make_df(spark, "departments", DEPARTMENTS)
    keyed_logs = with_depart_id(logs).repartition(5)
    assert rows_of(term.courses_per_department(keyed_logs, departments)) == rows_of(
        term.courses_per_department(logs, departments)
    )
