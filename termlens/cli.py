"""Command-line interface. Run with ``python -m termlens COMMAND`` or through ``spark-submit``."""

import argparse
import inspect
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from termlens import schema
from termlens.catalog import named_queries
from termlens.errors import TermlensError
from termlens.models import forecast, live_term, outcomes, sketches
from termlens.models.training import load_model
from termlens.plans import cleaning, log_load, views
from termlens.plans.corrections import merge_corrections
from termlens.plans.database_import import import_table
from termlens.plans.department_reload import reload_departments
from termlens.plans.export import build_export
from termlens.plans.portal import PortalDatabase
from termlens.plans.restatement import restate_term
from termlens.plans.semester import run_semester_reports
from termlens.plans.sql_script import run_sql_file
from termlens.plans.weekly_summary import WeeklySummary
from termlens.session import create_session_builder
from termlens.sources import folders
from termlens.sources.csv_files import CsvSource, read_csv_source
from termlens.sources.jdbc import Database
from termlens.sources.stored import StoredTable
from termlens.sources.tables import (
    require_columns,
    require_table,
    stream_table,
    get_table_path,
)
from termlens.streaming.event_counts import StudentLeaderboard, WeeklyRollup
from termlens.streaming.log_feed import DepartmentActivity, LogIngest
from termlens.streaming.presence import InactivityAlerts, StudySessions
from termlens.streaming.register_feed import EnrolmentUpsert

# Streaming job name -> (job class, source table).
_STREAMS = {
    "log-ingest": (LogIngest, "log_csv_records"),
    "department-activity": (DepartmentActivity, "user_logs"),
    "enrolments": (EnrolmentUpsert, "enrolment_records"),
    "weekly-rollup": (WeeklyRollup, "portal_events"),
    "leaderboard": (StudentLeaderboard, "portal_events"),
    "sessions": (StudySessions, "portal_events"),
    "alerts": (InactivityAlerts, "portal_events"),
}

# Model name -> (training function, feature extraction function, prediction function).
_MODELS = {
    "grade": (
        outcomes.predict_final_grade,
        outcomes.grade_inputs,
        outcomes.predicted_grades,
    ),
    "risk": (
        outcomes.failure_early_warning,
        outcomes.risk_inputs,
        outcomes.failure_risks,
    ),
    "activity": (
        forecast.forecast_next_week,
        forecast.forecast_inputs,
        forecast.forecasts,
    ),
}

_PATHS = {
    "logs": "folder of weekly CSV exports",
    "departments": "folder of CSV editions of the department list",
    "target": "folder in which the job keeps its tables",
    "data": "data folder: Parquet tables, or the target of a load",
    "output": "folder to write to",
    "model": "folder of the trained model",
    "feed": "Parquet file or folder with the new rows",
}


def _get_log_table(spark: SparkSession, args: Namespace) -> StoredTable:
    return StoredTable(spark, f"{args.target}/user_logs")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _init(spark: SparkSession, args: Namespace) -> DataFrame:
    """build the log table, department table and enriched view from CSV files"""
    return PortalDatabase(spark, args.target).initialise(args.logs, args.departments)


def _resume(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """resume an interrupted initial load and show the status of each file"""
    database = PortalDatabase(spark, args.target)
    if database.resume(
        args.logs, args.departments, args.files_per_step, args.max_steps
    ):
        return database.file_report()
    print("The load is not finished yet; run this command again.")
    return None


def _load_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """incrementally load new exports into the log table, or run a full refresh"""
    loader = log_load.LogLoad(spark, args.target, keyed=not args.any_depart)
    source = CsvSource(spark, args.logs)
    if args.replace:
        loader.replace_all(source)
    else:
        loader.run(source)
    return loader.journal.read()


def _reload_departments(spark: SparkSession, args: Namespace) -> DataFrame:
    """overwrite the department table with the latest valid snapshot"""
    return reload_departments(spark, args.departments, args.target)


def _rejects(spark: SparkSession, args: Namespace) -> DataFrame:
    """quarantine every record that would fail a log load, with its rejection reason"""
    records_df = read_csv_source(spark, args.logs)
    return log_load.quarantine_rejects(
        records_df, StoredTable(spark, args.output)
    ).drop("record_text")


def _import_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """import a table over JDBC; credentials come from TERMLENS_DB_USER and _PASSWORD"""
    credentials = os.environ.get("TERMLENS_DB_USER"), os.environ.get(
        "TERMLENS_DB_PASSWORD"
    )
    table_schema = schema.TABLE_SCHEMAS[args.name]
    return import_table(
        spark,
        Database(args.url, *credentials),
        args.table or args.name,
        f"{args.target}/{args.name}",
        args.replace,
        columns=table_schema,
        slice_by=args.slice_by or table_schema[0].name,
        slices=args.slices,
        split_by=args.split_by,
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """publish a data folder's log, departments and enriched view for later sessions"""
    tables = (
        require_table(spark, args.data, name) for name in ("user_logs", "departments")
    )
    views.publish(*tables, args.target)
    return views.enriched_view_reach(spark, args.target)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """backfill depart_id in the log table and show rows with an invalid department code"""
    table = _get_log_table(spark, args)
    flagged_df = cleaning.backfill_depart_id(table.read(), table, args.strict)
    return flagged_df.filter("bad_depart").select(*schema.LOG_KEY, "depart")


def _normalize(spark: SparkSession, args: Namespace) -> DataFrame:
    """convert the log table's weekly means from strings to numbers"""
    table = _get_log_table(spark, args)
    return cleaning.normalize_decimal_commas(table.read(), table, args.strict).select(
        schema.MEAN_COLUMNS
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """deduplicate the log table by course, student and week"""
    table = _get_log_table(spark, args)
    quarantine = StoredTable(spark, f"{args.target}/keyless_logs")
    compacted_df = cleaning.compact_logs(table.read(), table, quarantine)
    return compacted_df.filter("copies > 1").select(
        *schema.LOG_KEY, "copies", "versions"
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """merge late-arriving and corrected rows into the log table"""
    corrections_df = require_columns(spark.read.parquet(args.feed), "log_corrections")
    merged_df = merge_corrections(spark, corrections_df, args.target)
    return merged_df.filter("change_id IS NOT NULL").select(
        *schema.LOG_KEY, "change_id"
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """write the weekly CSV export from portal events and enrolment records"""
    events_df = require_table(spark, args.data, "portal_events")
    enrolments_df = require_table(spark, args.data, "enrolment_records")
    return build_export(events_df, enrolments_df, args.output, tuple(args.weeks))


def _summarise(spark: SparkSession, args: Namespace) -> DataFrame:
    """incrementally aggregate a batch of events into the summary by course and week"""
    summary = WeeklySummary(spark, args.target)
    summary.update(
        require_columns(spark.read.parquet(args.feed), "portal_events"), args.batch
    )
    return summary.table.read()


def _semester(spark: SparkSession, args: Namespace) -> DataFrame:
    """run and save the thirteen term reports"""
    return run_semester_reports(spark, args.data, args.output)


def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """restate a reported term with late-arriving files and corrections, and show changed metrics"""
    corrections_df = require_columns(spark.read.parquet(args.feed), "log_corrections")
    metrics_df = restate_term(
        spark, args.data, args.logs, args.departments, corrections_df, args.output
    )
    return metrics_df.filter(
        "status != 'kept' OR NOT published_figure <=> restated_figure"
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run an SQL file against user_logs, departments and enriched_user_logs"""
    for result_df in run_sql_file(spark, args.data, args.file, args.output):
        result_df.show(args.rows, truncate=False)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a named query; see 'list' for the available queries"""
    for table_name in schema.TABLE_SCHEMAS:
        if folders.exists(spark, get_table_path(args.data, table_name)):
            require_table(spark, args.data, table_name)
    result_df = named_queries()[args.name](spark, args.data)
    return _write_and_read_back(result_df, args.output) if args.output else result_df


def _active_students(spark: SparkSession, args: Namespace) -> DataFrame:
    """estimate active students per department over a week range from stored sketches"""
    table = StoredTable(spark, f"{args.target}/student_sketches")
    if args.data:
        tables = (
            require_table(spark, args.data, name)
            for name in ("user_logs", "departments")
        )
        table.replace(sketches.active_student_sketches(*tables))
    return sketches.active_students_between(table.read(), *args.weeks)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """train a model on a completed term and save it with its holdout metrics"""
    train, _, _ = _MODELS[args.kind]
    return train(require_table(spark, args.data, "user_logs"), args.model)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """score another term's log with a saved model"""
    _, build_features, predict = _MODELS[args.kind]
    logs_df = require_table(spark, args.data, "user_logs")
    return _write_and_read_back(
        predict(build_features(logs_df), load_model(args.model)), args.output
    )


def _score_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """score the current term's events with a saved risk model and show the highest risk scores"""
    table_names = ("portal_events", "enrolment_records")
    tables = (require_table(spark, args.data, name) for name in table_names)
    scores_df = live_term.score_live_term(
        *tables, args.model, args.target, args.last_week
    )
    return scores_df.orderBy("risk", ascending=False)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a streaming job that updates a table from a Parquet file source"""
    job_class, source_table = _STREAMS[args.job]
    static_dfs = (
        [require_table(spark, args.data, "departments")]
        if job_class is DepartmentActivity
        else []
    )
    job = job_class(spark, args.target, *static_dfs)
    job.start(
        stream_table(spark, args.data, source_table), args.every
    ).awaitTermination()
    return job.result()


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """list the folders of superseded table versions, which are safe to delete"""
    for name in folders.children(spark, args.target):
        for folder in StoredTable(spark, f"{args.target}/{name}").obsolete_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termlens")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="name every query and say what it does")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--rows", type=int, default=10, help="how many rows to show"
        )
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, help=_PATHS[option])
        return subparser

    add_command("init", _init, "logs", "departments", "target")
    resume_parser = add_command("resume", _resume, "logs", "departments", "target")
    resume_parser.add_argument(
        "--files-per-step", type=int, default=log_load.FILES_PER_STEP
    )
    resume_parser.add_argument(
        "--max-steps", type=int, help="stop after this many steps"
    )
    load_parser = add_command("load-logs", _load_logs, "logs", "target")
    load_parser.add_argument("--replace", action="store_true", help="replace all rows")
    load_parser.add_argument(
        "--any-depart", action="store_true", help="accept any code; no depart_id"
    )
    add_command("reload-departments", _reload_departments, "departments", "target")
    add_command("rejects", _rejects, "logs", "output")

    import_parser = add_command("import-table", _import_table, "target")
    import_parser.add_argument("name", choices=["user_logs", "departments"])
    import_parser.add_argument("--url", required=True, help="JDBC address")
    import_parser.add_argument(
        "--table", help="its name in the database, if that differs"
    )
    import_parser.add_argument("--slices", type=int, default=8)
    import_parser.add_argument(
        "--slice-by", help="integer column to slice by; by default the first"
    )
    import_parser.add_argument(
        "--split-by", help="column to split a crowded value; by default userid"
    )
    import_parser.add_argument(
        "--replace", action="store_true", help="replace an earlier copy"
    )
    add_command("publish", _publish, "data", "target")

    for name, handler in (("backfill", _backfill), ("normalize", _normalize)):
        repair_parser = add_command(name, handler, "target")
        repair_parser.add_argument(
            "--strict", action="store_true", help="fail on a bad value"
        )
    add_command("compact", _compact, "target")
    add_command("merge", _merge, "feed", "target")

    export_parser = add_command("export", _export, "data", "output")
    export_parser.add_argument(
        "--weeks", type=int, nargs=2, default=schema.TERM_WEEK_RANGE
    )
    summary_parser = add_command("summarise", _summarise, "feed", "target")
    summary_parser.add_argument(
        "--batch", required=True, help="a name of its own, such as 2026-03"
    )
    add_command("semester", _semester, "data", "output")
    add_command("restate", _restate, "data", "logs", "departments", "feed", "output")
    sql_parser = add_command("sql", _sql, "data")
    sql_parser.add_argument("file")
    sql_parser.add_argument(
        "--output", help="folder in which to save every whole result, as Parquet"
    )
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument("--output", help="new folder for the result, as Parquet")
    active_parser = add_command("active-students", _active_students, "target")
    active_parser.add_argument(
        "--data", help="data folder from which to build the sketches first"
    )
    active_parser.add_argument(
        "--weeks", type=int, nargs=2, default=schema.TERM_WEEK_RANGE
    )
    add_command("train", _train, "data", "model").add_argument("kind", choices=_MODELS)
    add_command("score", _score, "data", "model", "output").add_argument(
        "kind", choices=_MODELS
    )
    live_parser = add_command("score-live", _score_live, "data", "model", "target")
    live_parser.add_argument("--last-week", type=int, default=outcomes.EARLY_WEEK)
    stream_parser = add_command("stream", _stream, "data", "target")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add_command("obsolete", _obsolete, "target")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("termlens").setLevel(logging.INFO)
    try:
        result_df = args.run(
            create_session_builder(f"termlens {args.command}").getOrCreate(), args
        )
    except (TermlensError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0
