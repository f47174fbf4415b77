"""Batch job entry points, each taking a Spark session and a data directory.

Each writes its tables to a unique path in the shared workspace and returns rows read from there.
To choose the output path, call the underlying job or use the CLI. Load jobs read the given CSV
directories and default to the CSV record tables in the data directory.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termlens.plans import export, views
from termlens.plans.restatement import restate_term
from termlens.plans.semester import run_semester_reports
from termlens.plans.sql_script import SCRIPTS, run_sql_file
from termlens.schema import DEPARTMENTS, LOG_KEY, MEAN_COLUMNS
from termlens.sources.stored import StoredTable
from termlens.sources.tables import (
    read_events,
    read_logs,
    read_logs_and_departments,
    read_table,
    get_table_path,
)
from termlens.sources.workspace import make_unique_path


def _resolve_csv_paths(
    data_dir: str, logs: str | None, editions: str | None
) -> tuple[str, str]:
    return (
        logs or get_table_path(data_dir, "log_csv_records"),
        editions or get_table_path(data_dir, "department_csv_records"),
    )


def _new_table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, make_unique_path(spark, name))


def create_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the log table used by the repair and merge jobs, and read it back."""
    table = _new_table(spark, "logs")
    table.create(read_logs(spark, data_dir), if_absent=True)
    return table.read()


def weekly_export_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly CSV export for the current term and read it back."""
    enrolment_records = read_table(spark, data_dir, "enrolment_records")
    return export.build_export(
        read_events(spark, data_dir),
        enrolment_records,
        make_unique_path(spark, "export"),
    )


def semester_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the thirteen term reports, and return a summary of their rows."""
    return run_semester_reports(spark, data_dir, make_unique_path(spark, "reports"))


def adhoc_sql_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled example of an ad hoc SQL script and return its last result."""
    script_path = SCRIPTS / "department_overview.sql"
    *_, last_result = run_sql_file(
        spark, data_dir, script_path, make_unique_path(spark, "results")
    )
    return last_result


def sql_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each result of the bundled SQL extract script and return their union."""
    script_path = SCRIPTS / "department_extracts.sql"
    results = enumerate(
        run_sql_file(spark, data_dir, script_path, make_unique_path(spark, "results")),
        1,
    )
    numbered_results = (
        df.select(lit(statement_no).alias("statement_no"), "*")
        for statement_no, df in results
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), numbered_results
    )


def term_restatement(
    spark: SparkSession,
    data_dir: str,
    logs: str | None = None,
    editions: str | None = None,
) -> DataFrame:
    """Restate a term with late-arriving files and corrections, and compare old and new metrics."""
    csv_paths = _resolve_csv_paths(data_dir, logs, editions)
    corrections = read_table(spark, data_dir, "log_corrections")
    return restate_term(
        spark, data_dir, *csv_paths, corrections, make_unique_path(spark, "restatement")
    )
