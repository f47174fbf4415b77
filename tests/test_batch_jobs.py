"""Test the output, rerun behaviour and crash recovery of the repair, export and report jobs."""

import random
from datetime import datetime

import pytest

from termlens import schema
from termlens.errors import ScriptError, SourceError
from termlens.plans import export, views
from termlens.plans.export import weekly_export
from termlens.plans.restatement import restate_term
from termlens.plans.semester import run_semester_reports, term_reports
from termlens.plans.sql_script import run_sql_file, read_saved_results, split_statements
from termlens.plans.weekly_summary import WeeklySummary, monthly_batches
from termlens.sources.stored import StoredTable
from termlens.sources.tables import read_events, read_logs, read_table
from termlens.sql_specs import expand_includes, load_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    make_csv_records,
    list_paths_recursively,
    make_df,
    make_log_record,
    rows_of,
    stop_during_write,
    make_df_from_tuples,
    write_csv_folder,
    write_tables,
)

SAMPLE_KEY = {"courseid": 1, "userid": 1, "num_week": 6}
COURSE_WEEKS_SQL = expand_includes("""
    SELECT courseid, num_week, sum(s_all)::BIGINT AS events, count(*) AS students
    FROM ${weekly_rollup} GROUP BY ALL
""")


@pytest.fixture
def logs(spark, odd_data):
    return read_logs(spark, odd_data)


@pytest.fixture
def table(spark, tmp_path, logs):
    stored_table = StoredTable(spark, str(tmp_path / "user_logs"))
    stored_table.create(logs)
    return stored_table


def test_restatement_recovers_from_crash_in_any_step(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        user_logs=[SAMPLE_KEY | {"depart": "1", "s_all": 2, "s_all_avg": "1,5"}],
        departments=[{"id": 1, "department_name": "Old"}],
        log_csv_records=make_csv_records(
            {"a": [make_log_record(courseid=2, depart=1)], "b": ["?"]}
        ),
        department_csv_records=make_csv_records({"1": ["1,New"]}),
    )
    change = SAMPLE_KEY | {
        "change_id": 1,
        "change_kind": "upsert",
        "depart": "01",
        "s_all_avg": "2,5",
    }
    sources = [
        f"{data_dir}/{kind}_csv_records.parquet" for kind in ("log", "department")
    ]
    corrections = make_df(spark, "log_corrections", [change])
    output_dir = str(tmp_path / "out")
    for write_number in [14, 15, 2, 3, 2, 3, 4, 4, 5, 9]:
        with stop_during_write(write_number), pytest.raises(SimulatedCrash):
            restate_term(spark, data_dir, *sources, corrections, output_dir)
    diff_df = restate_term(spark, data_dir, *sources, corrections, output_dir)
    assert_rows(
        diff_df.filter("report IN ('average_activity', 'courses_per_department')"),
        ("average_activity", None, "kept", 1.5, 2.5),
        ("courses_per_department", "Old", "removed", 1.0, None),
        ("courses_per_department", "New", "added", None, 2.0),
    )
    updated_df = StoredTable(spark, f"{output_dir}/tables/user_logs").read()
    assert_rows(
        updated_df.select("courseid", "depart_id", "s_all_avg"),
        (1, 1, 2.5),
        (2, 1, None),
    )
    assert_rows(
        restate_term(spark, data_dir, *sources, corrections, output_dir),
        *rows_of(diff_df),
    )


def test_restatement_writes_each_log_row_once_and_ingests_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", user_logs=[SAMPLE_KEY | {"userid": n} for n in (1, 2, 3, 3)]
    )
    late_record = make_log_record(**SAMPLE_KEY | {"userid": 4})
    exports_dir = write_csv_folder(
        tmp_path / "exports", {"b.csv": [make_log_record(**SAMPLE_KEY), late_record]}
    )
    snapshots_path = f"{data_dir}/department_csv_records.parquet"
    output_dir = str(tmp_path / "out")
    table = StoredTable(spark, f"{output_dir}/tables/user_logs")

    def run_restatement(*changes: dict):
        corrections = make_df(spark, "log_corrections", changes)
        restate_term(
            spark, data_dir, exports_dir, snapshots_path, corrections, output_dir
        )
        return table.read().select("userid", "change_id")

    rows = [(1, 7), (3, None), (3, None), (4, None)]
    assert_rows(
        run_restatement(SAMPLE_KEY | {"change_id": 7, "change_kind": "upsert"}),
        *rows,
        (2, None),
    )
    files = [
        str(file)
        for file in list_paths_recursively(table.path)
        if file.suffix == ".parquet"
    ]
    assert spark.read.parquet(*files).count() == 5

    write_csv_folder(
        tmp_path / "exports", {"a.csv": [make_log_record(**SAMPLE_KEY | {"userid": 5})]}
    )
    delete = SAMPLE_KEY | {"userid": 2, "change_id": 8, "change_kind": "delete"}
    assert_rows(run_restatement(delete), *rows, (5, None))


def test_export_means_start_at_the_first_exported_week(spark):
    timestamps = [datetime(2026, 2, day) for day in (2, 9, 9, 23)]
    events = [
        SAMPLE_KEY | {"event_id": n, "occurred_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    records = make_df(spark, "enrolment_records", [SAMPLE_KEY | {"record_id": 1}])
    export_df = weekly_export(
        make_df(spark, "portal_events", events), records, weeks=(7, 10)
    )
    actual = sorted(rows_of(export_df.select("num_week", "s_all", "s_all_avg")))
    assert actual == [(7, 2, "2"), (8, 0, "1"), (9, 1, "1"), (10, 0, "0,75")]


def test_summary_is_independent_of_batch_boundaries(spark, tmp_path, odd_data):
    events = generate_edge_case_tables()["portal_events"]
    event_batches = [events[:300], events[300:], random.Random(4).sample(events, 200)]
    for index, batch_rows in enumerate(event_batches):
        batch = make_df(spark, "portal_events", batch_rows), f"part{index}"
        with stop_during_write(index + 1), pytest.raises(SimulatedCrash):
            WeeklySummary(spark, str(tmp_path)).update(*batch)
        WeeklySummary(spark, str(tmp_path)).update(*batch)
    summary = WeeklySummary(spark, str(tmp_path))
    files = list_paths_recursively(tmp_path)
    summary.update(*batch)
    assert list_paths_recursively(tmp_path) == files
    assert_matches_sql(summary.table.read(), COURSE_WEEKS_SQL, odd_data)


def test_interrupted_batch_can_be_retried_under_another_name(spark, tmp_path, odd_data):
    summary = WeeklySummary(spark, str(tmp_path))
    events = read_events(spark, odd_data)
    with stop_during_write(2), pytest.raises(SimulatedCrash):
        summary.update(events, "monday")
    summary.update(events, "tuesday")
    assert_matches_sql(summary.table.read(), COURSE_WEEKS_SQL, odd_data)


def test_late_event_updates_only_the_affected_week(spark, tmp_path, odd_data):
    summary = WeeklySummary(spark, str(tmp_path))
    for batch in monthly_batches(read_events(spark, odd_data)):
        summary.update(*batch)
    assert_matches_sql(summary.table.read(), COURSE_WEEKS_SQL, odd_data)
    before = summary.table.read().filter("courseid = 10 AND num_week = 11").first()
    late_event = {
        "event_id": -1,
        "courseid": 10,
        "userid": 999,
        "occurred_at": datetime(2026, 3, 9),
    }
    late_event["received_at"] = datetime(2026, 8, 1)
    summary.update(make_df(spark, "portal_events", [late_event]), "late")
    updated_rows = rows_of(summary.table.read_batch("late"))
    assert updated_rows == [(10, 11, before.events + 1, before.students + 1)]


def test_term_reports_do_not_rescan_log_files(spark, odd_data, logs):
    reports = term_reports(logs, read_table(spark, odd_data, "departments"))
    log_files = set(logs.inputFiles())
    assert log_files
    assert [
        name for name, report in reports.items() if log_files & set(report.inputFiles())
    ] == []


def test_preaggregated_term_reports_account_for_nulls_and_duplicates(spark):
    # Synthetic rows with deliberate data quality issues.
    columns = "courseid userid num_week name_osno namer_level depart s_all s_all_avg"
    rows = [(1, 1, 6, "1", "5", "7", 4, "1,5")] * 3 + [
        (1, 1, 6, "1", "5", "07", None, "x"),
        (1, 2, 6, None, "3", "8", 8, "6"),
        (2, 2, 6, "2", "2", "8", None, None),
        (None, 2, None, "2", "4", None, 5, "2"),
        (2, None, 7, "2", "5", "8", None, None),
    ]
    departments = make_df_from_tuples(
        spark, "departments", "id department_name", [(7, "A"), (8, "B")]
    )
    reports = term_reports(
        make_df_from_tuples(spark, "user_logs", columns, rows), departments
    )
    assert_rows(reports["average_activity"], (2.5,))
    assert_rows(
        reports["weekly_average_events"], (6, 5.0, 5), (7, None, None), (None, 5.0, 5)
    )
    assert_rows(
        reports["peak_week_by_funding"].select("name_osno", "week_number", "avg_s_all"),
        ("бюджет", 6, 4.0),
        ("контракт", 6, None),
        (None, 6, 8.0),
    )
    assert_rows(reports["grade_distribution"], ("2", 1), ("3", 1), ("4", 1), ("5", 1))
    assert_rows(reports["most_active_student"], (2, 13))
    assert_rows(reports["top_department_excellent"], ("A", 1))
    assert_rows(reports["top_department_failing"], ("B", 1))
    assert_rows(reports["most_shared_course_grade"], (1, 3, 4.0))


def test_semester_run_validates_schemas_before_writing(spark, tmp_path, logs):
    logs.drop("s_all").write.parquet(str(tmp_path / "user_logs.parquet"))
    with pytest.raises(SourceError, match="s_all"):
        run_semester_reports(spark, str(tmp_path), str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "-- it's; ok\nSELECT ';', 'a\\';', `b;` /* ; */;;\n\nSELECT \"x;\" -- ;\n;/* end */\n"
    assert list(split_statements(script)) == [
        (2, "SELECT ';', 'a\\';', `b;` /* ; */"),
        (4, 'SELECT "x;" -- ;'),
    ]


def test_sql_script_can_average_weekly_means(spark, tmp_path, odd_data):
    script = tmp_path / "mean.sql"
    script.write_text("select mean(S_All_Avg) average_activity from user_logs")
    (result_df,) = run_sql_file(spark, odd_data, script)
    assert_matches_sql(result_df, load_sql("average_activity"), odd_data)


@pytest.mark.parametrize(
    "mistake", ["SELEC 1", "SELECT int(depart) FROM user_logs", "TABLE gone"]
)
def test_sql_script_stops_at_first_error(spark, tmp_path, odd_data, mistake):
    script = tmp_path / "broken.sql"
    script.write_text(
        f"TABLE departments;\n{mistake};\nCREATE TEMP VIEW reached AS SELECT 1;"
    )
    with pytest.raises(ScriptError, match="line 2"):
        list(run_sql_file(spark, odd_data, script))
    assert not spark.catalog.tableExists("reached")


def test_saved_results_are_complete_and_replaced_on_rerun(
    spark, tmp_path, odd_data, logs
):
    script = tmp_path / "extracts.sql"
    output_dir = str(tmp_path / "results")
    script.write_text(
        "SELECT name_vatt FROM user_logs; TABLE departments LIMIT 0; SELECT 3 AS n"
    )
    checkpoint_paths = list_paths_recursively(spark.conf.get("spark.checkpoint.dir"))
    list(run_sql_file(spark, odd_data, script, output_dir))
    assert (
        list_paths_recursively(spark.conf.get("spark.checkpoint.dir"))
        == checkpoint_paths
    )
    text_df, empty_df, _ = read_saved_results(spark, output_dir).values()
    assert_same_rows(rows_of(text_df), rows_of(logs.select("name_vatt")))
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("id", "bigint"),
        ("department_name", "string"),
    ]

    script.write_text(
        "SELECT 1 AS n; SELECT int(depart) AS n FROM user_logs; SELECT 3 AS n"
    )
    with pytest.raises(ScriptError, match="statement 2"):
        list(run_sql_file(spark, odd_data, script, output_dir))
    assert {
        n: rows_of(df) for n, df in read_saved_results(spark, output_dir).items()
    } == {1: [(1,)]}


def test_published_views_persist_across_sessions_and_can_be_replaced(spark, tmp_path):
    def read_in_new_session(view: str) -> list[tuple]:
        new_session = spark.newSession()
        views.register_views(new_session, str(tmp_path))
        return rows_of(new_session.table(view))

    departments = make_df(
        spark, "departments", [{"id": 7, "department_name": "Physics"}]
    )
    views.publish(
        make_df(spark, "user_logs", [SAMPLE_KEY | {"depart": "07"}]),
        departments,
        str(tmp_path),
    )
    assert read_in_new_session("enriched_user_logs") == [(1, 1, "Physics")]
    for column, value in (("department_name", "Physics"), ("userid", 1)):
        statement = f"SELECT {column} FROM enriched_user_logs"
        views.publish_views(spark, str(tmp_path), {"own": statement})
        assert read_in_new_session("own") == [(value,)]
    with pytest.raises(Exception, match="absent"):
        views.publish_views(spark, str(tmp_path), {"own": "TABLE absent"})
    assert read_in_new_session("own") == [(1,)]
