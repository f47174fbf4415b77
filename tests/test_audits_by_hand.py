"""Test data quality audits on deliberately invalid synthetic rows with hand-computed results."""

from datetime import datetime, timedelta

import pytest

from termlens.quality import deliveries, log_audits, register
from tests.support import (
    assert_rows,
    make_csv_records,
    make_df,
    rows_of,
    make_df_from_tuples,
)

MONDAY = datetime(2026, 3, 2)


@pytest.fixture
def log(spark):
    return lambda columns, *rows: make_df_from_tuples(spark, "user_logs", columns, rows)


def make_departments_df(spark, *names: str):
    return make_df_from_tuples(
        spark, "departments", "id department_name", enumerate(names, start=1)
    )


def test_profile_distinguishes_null_from_empty_and_counts_code_points(log):
    logs = log("s_all depart", (-1, ""), (7, "😀я"), (7, None), (None, None))
    profile = {row[0]: row[1:] for row in rows_of(log_audits.profile_columns(logs))}
    assert len(profile) == 22
    assert profile["s_all"] == (1, 2, -1, 7, None)
    assert profile["depart"] == (2, 2, None, None, 2)
    assert profile["kurs"] == profile["leveled"] == (4, 0, None, None, None)


def test_counts_rule_violations_at_boundary_values(log):
    logs = log(
        "courseid userid num_week s_all s_course_viewed namer_level name_osno num_sem kurs",
        (1, 1, 1, 2, 2, "2", "1", 3, 2),
        (1, 1, 53, 0, None, "5", "2", 4, 2),
        (1, 1, 54, 1, 2, " 5", "3", 5, 2),
        (1, 1, 54, None, -1, "", None, 2, 2),
        (1, None, 6, -1, None, None, None, None, 2),
        (1, None, 6, None, 3, None, None, 1, None),
    )
    assert dict(rows_of(log_audits.audit_rules(logs))) == {
        "null_key": 2,
        "repeated_key": 1,
        "bad_week": 2,
        "negative_counter": 2,
        "total_too_small": 2,
        "unknown_grade": 2,
        "unknown_funding": 1,
        "semester_mismatch": 2,
    }


def test_classifies_department_codes_by_status(spark, log):
    rows = [("+1", 10), ("+1", 10), ("+1", None), ("02", 10)]
    rows += [("", 10), (str(2**63), 10), (None, None)]
    assert_rows(
        log_audits.audit_department_codes(
            log("depart courseid", *rows), make_departments_df(spark, "A")
        ),
        ("+1", 1, "matched", 3, 1),
        ("02", 2, "orphan", 1, 1),
        ("", None, "unreadable", 1, 1),
        (str(2**63), None, "unreadable", 1, 1),
        (None, None, "missing", 1, 0),
    )


def test_finds_visually_confusable_department_names(spark, log):
    confusable_names = [
        "Новый учёт",
        "НОВЫЙ УЧЁТ\t",
        " Новый\N{NO-BREAK SPACE}учёт\N{NO-BREAK SPACE}",
        "Новыи\N{COMBINING BREVE} уче\N{COMBINING DIAERESIS}т",
        "\N{LATIN CAPITAL LETTER H}овый уч\N{LATIN SMALL LETTER E WITH DIAERESIS}т",
        "Новый учёт\N{ZERO WIDTH SPACE}",
    ]
    departments = make_departments_df(
        spark, *confusable_names, "Новыи учёт", "Новый учет", "Новыйучёт"
    )
    result_df = log_audits.find_confusable_departments(
        log("depart", ("2",), ("02",), ("7",)), departments
    )
    expected = [
        (n, name, 1, 2 if n == 2 else 0)
        for n, name in enumerate(confusable_names, start=1)
    ]
    assert_rows(result_df, *expected)


def test_attribute_conflicts_ignore_nulls_but_not_zero_padding(log):
    rows = [(1, "7", 2, "5"), (1, "7", 2, "5"), (1, "07", 10, None)]
    rows += [(None, "1", 1, ""), (None, "2", 1, "")]
    logs = log("courseid userid depart kurs namer_level", *((9, *row) for row in rows))
    result_df = log_audits.find_attribute_conflicts(logs)
    assert_rows(result_df, (9, 1, "depart", 2, "07 | 7"), (9, 1, "kurs", 2, "10 | 2"))


def test_supplied_means_use_tolerance_of_one_thousandth(log):
    rows = [
        (6, 1, "1"),
        (6, 2, "2"),
        (7, None, "2,0005"),
        (8, 5, "3.502"),
        (8, 5, "3.502"),
    ]
    rows += [(9, 2, "NaN"), (99, 1, "7")]
    logs = log(
        "courseid userid num_week s_all s_all_avg", *((1, 1, *row) for row in rows)
    )
    duplicate_row = (1, 1, 8, "s_all", 3.502, 3.5)
    result_df = log_audits.audit_supplied_means(logs)
    assert_rows(result_df, (1, 1, 6, "s_all", 1.0, 2.0), duplicate_row, duplicate_row)


@pytest.mark.parametrize("copies", [2, 3_000])
def test_running_mean_counts_duplicate_weeks_once(log, copies):
    rows = [(1, 1, 5, None, "9"), (1, 1, 6, None, "1"), *[(1, 1, 6, 2, "3")] * copies]
    rows += [
        (1, 1, 6, 4, "4"),
        (1, 1, 7, None, None),
        (1, 1, 8, -1, "0"),
        (1, 2, 8, 7, "6"),
    ]
    rows += [(None, 1, 6, 1, "9"), (1, None, 6, 1, "9"), (1, 1, None, 50, "9")]
    result_df = log_audits.audit_supplied_means(
        log("courseid userid num_week s_all s_all_avg", *rows)
    )
    assert_rows(
        result_df,
        (1, 1, 6, "s_all", 1.0, 4.0),
        *[(1, 1, 6, "s_all", 3.0, 4.0)] * copies,
        (1, 1, 8, "s_all", 0.0, 1.5),
        (1, 2, 8, "s_all", 6.0, 7.0),
    )


def test_finds_gaps_only_between_valid_calendar_weeks(log):
    weeks = [(1, week) for week in (1, 3, 3, 4, 53, 99)] + [(2, 0), (2, 6), (2, None)]
    result_df = log_audits.find_week_gaps(
        log("courseid userid num_week", *((9, *w) for w in weeks))
    )
    assert_rows(result_df, (9, 1, 2, 2, 1), (9, 1, 5, 52, 48))


def test_reconciliation_reports_unmatched_enrolments_on_both_sides(spark):
    event_rows = [(1, 9, 1), (2, 9, 2), (2, 9, 2), (3, 9, None), (4, None, 3)]
    events = make_df_from_tuples(
        spark, "portal_events", "event_id courseid userid", event_rows
    )
    records = make_df_from_tuples(
        spark, "enrolment_records", "courseid userid", [(9, 1), (9, 3), (9, 3)]
    )
    result_df = register.reconcile_events(events, records)
    assert_rows(result_df, (9, 2, "unregistered", 1, 0), (9, 3, "never_active", 0, 2))


def test_computes_delivery_lag_at_boundary_values(spark):
    hour = 3600
    late_threshold = timedelta(days=10).total_seconds()
    lags = [
        (1, -1),
        (2, hour),
        (2, hour),
        (3, hour + 1),
        (4, late_threshold - 1),
        (5, late_threshold),
    ]
    rows = [(n, MONDAY, MONDAY + timedelta(seconds=lag)) for n, lag in lags] + [
        (6, None, MONDAY)
    ]
    events = make_df_from_tuples(
        spark, "portal_events", "event_id occurred_at received_at", rows
    )
    assert_rows(
        deliveries.compute_delivery_lag(events), (10, 5, 1, 1, 3, 1, late_threshold)
    )


def test_duplicate_file_detection_ignores_record_order_but_not_counts(spark):
    files = {
        "a": "xxy",
        "reordered": "yxx",
        "other repeats": "xyy",
        "part": "xy",
        "b": "",
        "c": "",
    }
    records = make_df(spark, "log_csv_records", make_csv_records(files))
    assert_rows(deliveries.find_duplicate_files(records), ("reordered", "a", 3))
