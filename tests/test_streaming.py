"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import contextlib
import random
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from termlens.plans.weekly_summary import WeeklySummary
from termlens.sources import folders
from termlens.sources.tables import stream_table
from termlens.sql_specs import load_sql
from termlens.streaming import queries
from termlens.streaming.event_counts import StudentLeaderboard, WeeklyRollup
from termlens.streaming.log_feed import DepartmentActivity
from termlens.streaming.presence import InactivityAlerts, StudySessions
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    rows_of,
    stored_rows_read,
)

# (query, source table, number of tables written per micro-batch)
STREAM_CASES = [
    (queries.stream_log_ingest, "log_csv_records", 2),
    (queries.stream_department_activity, "user_logs", 1),
    (queries.stream_enrolment_upsert, "enrolment_records", 1),
    (queries.stream_weekly_rollup, "portal_events", 3),
    (queries.stream_student_leaderboard, "portal_events", 3),
    (queries.stream_study_sessions, "portal_events", 2),
    (queries.stream_inactivity_alerts, "portal_events", 3),
]
MONDAY = datetime(2026, 3, 2)


def write_input_batch(data_dir: Path, table: str, rows: list[dict]) -> None:
    folder = data_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def make_event(event_id: int, offset: timedelta, userid: int = 1, **overrides) -> dict:
    timestamps = {"occurred_at": MONDAY + offset, "received_at": MONDAY + offset}
    return (
        {"event_id": event_id, "userid": userid, "courseid": 1} | timestamps | overrides
    )


def run_micro_batch(job, batch_name: str, *events: dict) -> list[tuple]:
    job.apply(job.prepare(make_df(job.spark, "portal_events", events)), batch_name)
    return sorted(rows_of(job.result()))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (StudySessions, "stream_study_sessions"),
        (InactivityAlerts, "stream_inactivity_alerts"),
    ],
)
@pytest.mark.parametrize("newest_first", [False, True])
def test_matches_sql_in_either_event_time_order(
    spark, tmp_path, odd_data, job, name, newest_first
):
    events = generate_edge_case_tables()["portal_events"]
    events.sort(key=lambda row: row["occurred_at"] or MONDAY, reverse=newest_first)
    job = job(spark, str(tmp_path))
    for start in range(0, len(events), 200):
        run_micro_batch(job, f"from{start}", *events[start : start + 200])
    assert_matches_sql(job.result(), load_sql(name), odd_data)


@pytest.mark.parametrize(
    "kind",
    [WeeklyRollup, StudentLeaderboard, StudySessions, InactivityAlerts, WeeklySummary],
)
def test_single_event_after_backlog_reads_only_its_partition(spark, tmp_path, kind):
    def process_batch(batch_name: str, events: list[dict]) -> None:
        job = kind(spark, str(tmp_path))
        df = make_df(spark, "portal_events", events)
        (
            job.update(df, batch_name)
            if kind is WeeklySummary
            else job.apply(job.prepare(df), batch_name)
        )

    # Twelve weeks with a new student every hour, so each table has up to 168 rows a week.
    process_batch(
        "backlog",
        [make_event(n, timedelta(hours=n), userid=n) for n in range(12 * 168)],
    )
    with stored_rows_read() as rows_read:
        process_batch("one", [make_event(-1, timedelta(weeks=12, minutes=-1))])
    assert rows_read.pop("seen_events", 25) == 25
    assert max(rows_read.values(), default=0) <= 168 + 1


def test_directory_listings_do_not_grow_with_batch_count(spark, tmp_path):
    def count_listings(num_batches: int) -> int:
        data_dir = tmp_path / str(num_batches)
        for event_id in range(num_batches):
            write_input_batch(
                data_dir, "portal_events", [make_event(event_id, timedelta(0))]
            )
        job = WeeklyRollup(spark, str(data_dir / "job"))
        with mock.patch.object(
            folders, "children", side_effect=folders.children
        ) as spy:
            counters = job.catch_up(
                stream_table(spark, str(data_dir), "portal_events", 1)
            )
        assert job.counters.last_batch() == f"batch{num_batches - 1}"
        assert counters.first().s_all == num_batches
        return [call.args[1] for call in spy.call_args_list].count(job.counters.path)

    assert count_listings(3) == count_listings(1)


def test_unknown_department_codes_do_not_grow_state(spark, tmp_path):
    departments = make_df(spark, "departments", [{"id": 1, "department_name": "A"}])
    logs = make_df(
        spark, "user_logs", [{"depart": str(code), "num_week": 6} for code in range(50)]
    )
    state = DepartmentActivity(spark, str(tmp_path), departments).prepare(logs)
    assert dict(rows_of(state.select("id", "rows"))) == {1: 1, None: 49}


def test_session_spanning_week_boundary_extends_from_either_week(spark, tmp_path):
    minute = timedelta(minutes=1)
    job = StudySessions(spark, str(tmp_path))
    run_micro_batch(
        job, "first", *(make_event(n, n * minute) for n in (-40, -20, 0, 20, 40))
    )
    run_micro_batch(job, "sunday", make_event(-70, -70 * minute))
    result = run_micro_batch(job, "monday", make_event(70, 70 * minute))
    assert result == [(1, MONDAY - 70 * minute, MONDAY + 70 * minute, 7, 1)]


def test_weekly_window_closes_exactly_at_end_of_grace_period(spark, tmp_path):
    job = WeeklyRollup(spark, str(tmp_path), grace=timedelta(hours=1))
    cutoff = MONDAY + timedelta(days=7, hours=1)
    on_time_event = make_event(
        1, timedelta(0), received_at=cutoff - timedelta(microseconds=1)
    )
    late_event = make_event(2, timedelta(days=6), received_at=cutoff)
    run_micro_batch(job, "first", late_event, make_event(3, timedelta(weeks=20)))
    weekly_counts = run_micro_batch(job, "second", on_time_event, late_event)
    assert [row[2:4] for row in weekly_counts] == [(10, 1), (30, 1)]
    assert [row.event_id for row in job.late_events.read().collect()] == [2]


def test_late_event_merges_two_sessions_without_rewriting_others(spark, tmp_path):
    offsets = [timedelta(minutes=minutes) for minutes in (0, 10, 20, 500)]
    job = StudySessions(spark, str(tmp_path), max_gap=timedelta(minutes=10))
    initial_sessions = run_micro_batch(
        job, "first", *(make_event(n, offsets[n]) for n in (0, 2, 3))
    )
    assert len(initial_sessions) == 3
    merged_sessions = run_micro_batch(
        job, "second", make_event(1, offsets[1], courseid=2)
    )
    assert merged_sessions == [
        (1, MONDAY, MONDAY + offsets[2], 3, 2),
        initial_sessions[2],
    ]
    rewritten_rows = job.sessions.read_batch("second").collect()
    assert max(row.session_end for row in rewritten_rows) == MONDAY + offsets[2]


def test_inactivity_alert_is_raised_closed_and_retracted(spark, tmp_path):
    day = timedelta(days=1)
    job = InactivityAlerts(spark, str(tmp_path), silence=7 * day)
    assert (
        run_micro_batch(
            job, "quiet", make_event(1, 0 * day), make_event(2, 7 * day, userid=2)
        )
        == []
    )
    alert = (1, 1, MONDAY, MONDAY + 7 * day)
    assert run_micro_batch(job, "raised", make_event(3, 8 * day, userid=2)) == [
        (*alert, None)
    ]
    assert run_micro_batch(job, "closed", make_event(4, 9 * day)) == [
        (*alert, MONDAY + 9 * day)
    ]
    assert run_micro_batch(job, "withdrawn", make_event(5, 4 * day)) == []


def test_running_job_updates_results_as_events_arrive(spark, tmp_path):
    job = StudentLeaderboard(spark, str(tmp_path / "job"), places=1)
    write_input_batch(
        tmp_path,
        "portal_events",
        [make_event(1, timedelta(0)), make_event(2, timedelta(0), userid=2)],
    )
    query = job.start(
        stream_table(spark, str(tmp_path), "portal_events"), every="1 second"
    )
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(query.stop)
        query.processAllAvailable()
        assert rows_of(job.result()) == [(10, 1, 1, 1)]
        new_events = make_df(
            spark, "portal_events", [make_event(3, timedelta(0), userid=2)]
        )
        new_events.write.parquet(str(tmp_path / "portal_events.parquet"), mode="append")
        query.processAllAvailable()
        assert rows_of(job.result()) == [(10, 1, 2, 2)]
