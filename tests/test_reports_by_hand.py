"""Report tests on small synthetic inputs, with results hand-calculated from report definitions."""

from datetime import date, datetime, timedelta

import pytest

from termlens.operators.events import weekly_counters
from termlens.reports import activity, cohorts, courses, departments, register, students
from tests.support import assert_rows, rows_of, make_df_from_tuples

MONDAY = datetime(2026, 3, 2)


@pytest.fixture
def log(spark):
    return lambda columns, *rows: make_df_from_tuples(spark, "user_logs", columns, rows)


@pytest.fixture
def listed(spark):
    return make_df_from_tuples(
        spark, "departments", "id department_name", enumerate("AACD", start=1)
    )


@pytest.fixture
def events(spark):
    def make_events_df(*rows):
        """Build portal events from rows ending in an offset in seconds from week 10's start."""
        event_rows = [
            (*row, None if offset is None else MONDAY + timedelta(0, offset))
            for *row, offset in rows
        ]
        columns = "event_id courseid userid event_name occurred_at"
        return make_df_from_tuples(spark, "portal_events", columns, event_rows)

    return make_events_df


@pytest.fixture
def journal(spark):
    def make_records_df(*rows):
        """Build records from (student, grade, funding, day of June) tuples in insertion order."""
        record_rows = [
            (n, 1, *row, datetime(2026, 6, day)) for n, (*row, day) in enumerate(rows)
        ]
        columns = "record_id courseid userid namer_level name_osno effective_at"
        return make_df_from_tuples(spark, "enrolment_records", columns, record_rows)

    return make_records_df


def test_scorecard_deduplicates_grades_per_enrolment(log, listed):
    logs = log(
        "depart courseid userid s_all namer_level",
        ("1", 10, 1, 4, "5"),
        ("01", 10, 1, 4, "5"),
        (" 1 ", 10, 1, None, "2"),
        ("1", None, 2, -1, "5"),
        ("1", 11, None, 3, "3"),
        ("2", 10, 1, None, " 5"),
        ("1.0", 12, 3, 9, "4"),
    )
    assert_rows(
        departments.build_scorecard(logs, listed.filter("id < 4")),
        (1, "A", 2, 2, 10, 2, 1, 3.5),
        (2, "A", 1, 1, 0, 0, 0, None),
        (3, "C", 0, 0, 0, 0, 0, None),
    )


def test_top_students_breaks_ties_by_lowest_id(log, listed):
    rows = [
        ("1", 7, 2),
        ("1", 7, 2),
        ("1", 5, 4),
        ("1", 6, 4),
        ("1", None, 9),
        ("2", 1, None),
    ]
    logs = log("depart userid s_all", *rows, ("2", 2, -1), ("9", 1, 9))
    result = departments.get_top_students(logs, listed, count=2)
    assert_rows(result, (1, "A", 1, 5, 4), (1, "A", 2, 6, 4), (2, "A", 1, 2, -1))


def test_weekly_trend_change_is_null_after_missing_week(log, listed):
    rows = [
        (0, 1, 9),
        (1, 1, 2),
        (1, 1, 2),
        (1, 2, 0),
        (2, 1, None),
        (53, None, 5),
        (54, 1, 9),
    ]
    logs = log(
        "depart num_week userid s_all", *(("1", *row) for row in rows), ("9", 1, 1, 1)
    )
    result = departments.compute_weekly_trend(logs, listed)
    assert_rows(
        result, (1, 1, 4, 1, None, 4), (1, 2, 0, 0, -4, 4), (1, 53, 5, 0, None, 9)
    )


def test_correlation_requires_three_observations_and_nonzero_variance(log, listed):
    first_dept_rows = [
        (1, None, "2"),
        (2, 1, "2"),
        (2, 1, "3"),
        (3, 1, "4"),
        (4, 9, "x"),
    ]
    rows = [
        *(("1", *row) for row in first_dept_rows),
        ("2", 1, 1, "2"),
        ("2", 2, 5, "5"),
    ]
    logs = log(
        "courseid depart userid s_all namer_level", *((10, *row) for row in rows)
    )
    result = departments.compute_activity_grade_correlation(logs, listed)
    assert_rows(
        result.filter("counter = 's_all'"), (1, "s_all", 3, 0.5), (2, "s_all", 2, None)
    )
    assert [
        row.correlation for row in result.filter("counter != 's_all'").collect()
    ] == [None] * 8


def test_coteaching_pairs_and_groups_exclude_unknown_departments(log, listed):
    dept_courses = [
        ("1", 10),
        ("01", 10),
        ("2", 10),
        ("2", 11),
        ("3", 11),
        ("3", 12),
        ("9", 12),
    ]
    logs = log(
        "depart courseid", *dept_courses, ("9", 13), ("4", 13), ("4", None), ("1", None)
    )
    pairs = departments.find_coteaching_pairs(logs, listed)
    assert_rows(pairs, (1, 2, "A", "A", 1, 1 / 2), (2, 3, "A", "C", 1, 1 / 3))
    groups = departments.find_coteaching_groups(logs, listed)
    assert_rows(groups, (1, "A", 1, 3), (2, "A", 1, 3), (3, "C", 1, 3), (4, "D", 4, 1))


def test_grade_summary_counts_each_enrolment_once(log):
    grade_rows = [
        (1, "2"),
        (1, "2"),
        (2, "2"),
        (2, "3"),
        (3, "4"),
        (4, "5"),
        (5, "4.0"),
        (None, "5"),
    ]
    logs = log(
        "courseid userid namer_level",
        *((10, *row) for row in grade_rows),
        (11, 1, None)
    )
    result = courses.summarize_grades(logs)
    assert_rows(result, (10, 5, 4, 3.5, 3.5, 0.25), (11, 1, 0, None, None, None))


def test_course_peak_week_breaks_ties_by_earliest_week_and_ignores_nulls(log):
    logs = log(
        "courseid num_week name_osno s_all s_course_viewed",
        (10, 7, "1", 6, 6),
        (10, 6, "1", 1, 2),
        (10, 6, "1", 2, None),
        (10, 6, None, 3, None),
        (10, None, "1", 99, 0),
        (11, 6, "2", None, 1),
        (11, 7, "2 ", -1, 1),
    )
    assert_rows(
        courses.peak_week_by_funding(logs),
        (10, "1", "бюджет", 6, 1.5, 2.0, None),
        (10, None, None, 6, 3.0, None, None),
        (11, "2 ", "2 ", 7, -1.0, 1.0, None),
    )


def test_retention_fills_missing_weeks(log):
    rows = [
        (1, 6, 1),
        (1, 6, 0),
        (2, 8, 2),
        (2, 8, 2),
        (3, 6, None),
        (4, 9, 0),
        (5, 99, 1),
    ]
    logs = log("courseid userid num_week s_all", *((10, *row) for row in rows))
    assert_rows(
        courses.compute_weekly_retention(logs),
        (10, 6, 4, 1, 2, 0.5),
        (10, 7, 4, 0, 1, 0.25),
        (10, 8, 4, 1, 1, 0.25),
        (10, 9, 4, 0, 0, 0.0),
    )


def test_courses_are_grouped_at_exactly_thirty_percent_overlap(log):
    course_users = {
        10: range(0, 6),
        11: range(3, 10),
        12: [8, 9, 9, None],
        13: [None],
        None: [1],
    }
    logs = log(
        "courseid userid",
        *((c, user) for c, users in course_users.items() for user in users)
    )
    assert_rows(
        courses.compute_course_overlaps(logs), (10, 11, 3, 0.3), (11, 12, 2, 2 / 7)
    )
    assert_rows(
        courses.find_programme_groups(logs),
        (10, 10, 2),
        (11, 10, 2),
        (12, 12, 1),
        (13, 13, 1),
    )


def test_semester_summary_assigns_each_academic_standing(log):
    logs = log(
        "userid courseid num_week s_all namer_level",
        (1, 10, 6, 1, "2"),
        (1, 10, 6, 1, "5"),
        (1, 11, 7, 0, "x"),
        (2, 10, 6, 3, "5"),
        (2, 11, None, 3, "2"),
        (3, 10, 6, None, "5"),
        (3, 11, 6, None, "4"),
        (4, None, 99, 2, "2"),
        (None, 10, 6, 1, "5"),
    )
    assert_rows(
        students.summarize_semester(logs),
        (1, 2, 2, 1, 5.0, "excellent"),
        (2, 2, 6, 1, 3.5, "failing"),
        (3, 2, 0, 0, 4.5, "passing"),
        (4, 0, 2, 1, None, "ungraded"),
    )


def test_tied_totals_share_rank_and_skip_next_rank(log):
    rows = [(1, 2), (1, 2), (2, 4), (3, None), (4, -1), (None, 9)]
    assert_rows(
        students.activity_rank(
            log("courseid userid s_all", *((10, *row) for row in rows))
        ),
        (10, 1, 4, 1, 1.0),
        (10, 2, 4, 1, 1.0),
        (10, 3, 0, 3, 0.5),
        (10, 4, -1, 4, 0.25),
    )


def test_outliers_exceed_iqr_threshold_and_require_ten_students(log):
    # Week 6 has Q1 = 2.25 and Q3 = 6.75, so the outlier threshold is 20.25.
    weeks = {6: [*range(8), 20, 21], 7: [5] * 9 + [6], 8: [0] * 8 + [99, None]}
    rows = [
        (10, week, *student)
        for week, values in weeks.items()
        for student in enumerate(values)
    ]
    result = students.activity_outliers(
        log("courseid num_week userid s_all", *rows, (10, 6, 9, 0))
    )
    assert_rows(result, (10, 9, 6, 21, 2.25, 6.75), (10, 9, 7, 6, 5.0, 5.0))


def test_outliers_ignore_null_keys_and_duplicate_rows(log):
    course_weeks = [(10, 6), (None, 6), (10, None)]
    rows = [
        (*key, *student) for key in course_weeks for student in enumerate([5] * 9 + [6])
    ]
    logs = log("courseid num_week userid s_all", *rows, *rows, (10, 6, None, 99))
    assert_rows(students.activity_outliers(logs), (10, 9, 6, 6, 5.0, 5.0))


def test_week_with_null_activity_ends_inactivity_streak(log):
    weeks = [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, None),
        (3, 0),
        (4, None),
        (5, 0),
        (6, 0),
        (7, 0),
        (7, 2),
    ]
    weeks += [(51, 0), (52, 0), (52, -1), (53, 0), (54, 5)]
    logs = log("courseid userid num_week s_all", *((10, 1, *week) for week in weeks))
    result = students.find_inactivity_streaks(logs)
    assert_rows(result, (10, 1, 1, 3, 3, True), (10, 1, 51, 53, 3, False))


def test_null_cohort_is_distinct_from_subtotal(log):
    logs = log(
        "name_osno kurs userid s_all",
        ("1", 1, 7, 2),
        ("1", 2, 7, 5),
        (None, 1, None, None),
    )
    result = cohorts.compute_activity_totals(logs).drop("name_formopril", "leveled")
    assert result.count() == 4 * (3 + 2 + 2 + 1)
    assert_rows(
        result.filter("rolled_up IN (7, 14, 15)"),
        (7, "1", None, 2, 1, 7, 3.5),
        (7, None, None, 1, 0, None, None),
        (14, None, 1, 2, 1, 2, 2.0),
        (14, None, 2, 1, 1, 5, 5.0),
        (15, None, None, 3, 1, 7, 3.5),
    )


def test_weekly_activity_is_grouped_by_final_grade(log):
    rows = [
        (1, 6, 1, "2"),
        (1, 6, 2, None),
        (1, None, 9, "4"),
        (2, 6, -1, "2"),
        (2, 7, None, "2"),
    ]
    logs = log(
        "courseid userid num_week s_all namer_level", *((10, *row) for row in rows)
    )
    logs = logs.union(log("courseid userid num_week s_all", (10, 3, 8, 1)))
    result = cohorts.weekly_activity_by_grade(logs)
    assert_rows(result, (6, -1.0, None, 1.5, None), (7, None, None, None, None))


def test_pre_exam_activity_requires_valid_date_and_week(log):
    valid_rows = [
        ("08.06.2025", 23, "1", 1),
        ("2025-06-02", 23, "1", 2),
        ("09.06.2025", 25, None, None),
    ]
    invalid_rows = [
        ("31.06.2025", 23, "1", 9),
        ("8.06.2025", 23, "1", 9),
        ("08.06.2025", 0, "1", 9),
    ]
    result = cohorts.compute_pre_exam_activity(
        log("date_vatt num_week name_osno s_all", *valid_rows, *invalid_rows)
    )
    assert_rows(result, (0, "1", 2, 1.5, None, None), (-1, None, 1, None, None, None))


def test_event_duration_is_gap_to_next_event_within_thirty_minutes(events):
    rows = [
        (1, 10, -0.5),
        (1, 10, -0.5),
        (2, 11, 1799.5),
        (3, 10, 1799.5),
        (4, None, 1800),
    ]
    rows += [(5, 11, 1900), (6, 11, 3700.000001), (7, 11, None)]
    result = activity.estimate_time_on_course(
        events(*((n, course, 1, None, offset) for n, course, offset in rows))
    )
    assert_rows(result, (10, 1, 9, 1, 1800.0), (10, 1, 10, 1, 0.5), (11, 1, 10, 3, 0.0))


def test_funnel_stage_must_occur_strictly_after_previous_stage(events):
    event_names = list(activity.FUNNEL_STAGE_EVENTS.values())
    visits = {
        1: [(1, 0), (0, 1), (1, 2), (2, 3), (3, 4)],
        2: [(0, 5), (1, 5), (2, 6)],
        3: [(3, 1)],
    }
    rows = [
        (10, user, event_names[stage], offset)
        for user, steps in visits.items()
        for stage, offset in steps
    ]
    result = activity.course_funnel(events(*((n, *row) for n, row in enumerate(rows))))
    assert_rows(result, (10, 3, 2, 1, 1, 1))


def test_running_mean_ignores_weeks_without_events(events):
    view_event = (1, 10, 1, "course_viewed", 0)
    two_week_offset = timedelta(weeks=2).total_seconds()
    events_df = events(
        view_event,
        view_event,
        (2, 10, 1, None, 1),
        (3, 10, 1, "Course_Viewed", two_week_offset),
    )
    result = rows_of(activity.compute_running_means(weekly_counters(events_df)))
    assert sorted(row[2:6] for row in result) == [
        (10, 2.0, 1.0, 0.0),
        (12, 1.5, 0.5, 0.0),
    ]


def test_grade_history_starts_new_period_only_when_latest_record_differs(journal):
    records = journal(
        (1, "5", "1", 9), (1, None, "1", 1), (1, None, "1", 2), (1, "2", "1", 9)
    )
    june_1 = datetime(2026, 6, 1)
    june_9 = datetime(2026, 6, 9)
    result = register.build_grade_history(records)
    assert_rows(
        result, (1, 1, 1, None, "1", june_1, june_9), (1, 1, 2, "2", "1", june_9, None)
    )


def test_daily_distribution_includes_all_grades_on_days_with_grade_changes(journal):
    initial_records = [(1, None, "1", 1), (1, "2", "1", 2), (2, "5", "1", 2)]
    new_funding = (1, "2", "2", 3)
    retake = (1, "4", "2", 4)
    annulled = (2, None, "1", 5)
    result = register.compute_daily_grade_distribution(
        journal(*initial_records, new_funding, retake, annulled)
    )
    expected_counts = {
        2: [(1, 0, 1), (0, 0, 0), (0, 0, 0), (1, 0, 1)],
        4: [(0, 1, 0), (0, 0, 0), (1, 0, 1), (0, 0, 1)],
        5: [(0, 0, 0), (0, 0, 0), (0, 0, 1), (0, 1, 0)],
    }
    by_day = result.select("day", "namer_level", "given", "taken_back", "enrolments")
    assert sorted(rows_of(by_day)) == [
        (date(2026, 6, day), grade, *counts)
        for day, grade_counts in expected_counts.items()
        for grade, counts in zip("2345", grade_counts)
    ]
