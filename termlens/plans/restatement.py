"""Restate a previously reported term and compare the published and restated metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from termlens.operators.logs import with_depart_id
from termlens.plans.cleaning import prepared_like, with_clean_means
from termlens.plans.corrections import merge_corrections, weekly_log_table
from termlens.plans.department_reload import reload_departments
from termlens.plans.log_load import LogLoad
from termlens.plans.semester import run_semester_reports
from termlens.sources.csv_files import CsvSource
from termlens.sources.stored import StoredTable
from termlens.sources.tables import require_table


def restate_term(
    spark: SparkSession,
    data_dir: str,
    log_dir: str,
    department_dir: str,
    corrections: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Apply late exports, corrections and department snapshots to a term copy and rerun its reports.

    Under ``output_dir``, ``published`` holds the reports on ``data_dir``, ``tables`` the updated
    tables, and ``restated`` the reports on those tables. Returns ``compare_reports`` of the two
    sets. Every step is idempotent, so the job can be rerun after a failure at any point.
    """
    published_digest = StoredTable(spark, f"{output_dir}/published/digest")
    if not published_digest.exists():
        published_digest.create(
            run_semester_reports(spark, data_dir, f"{output_dir}/published")
        )

    tables_dir = f"{output_dir}/tables"
    logs = with_clean_means(with_depart_id(require_table(spark, data_dir, "user_logs")))
    _update_logs(spark, logs, CsvSource(spark, log_dir), corrections, tables_dir)
    departments = require_table(spark, data_dir, "departments")
    reload_departments(spark, department_dir, tables_dir, initial=departments)

    restated_digest = run_semester_reports(spark, tables_dir, f"{output_dir}/restated")
    return compare_reports(published_digest.read(), restated_digest)


def _update_logs(
    spark: SparkSession,
    logs: DataFrame,
    late_exports: CsvSource,
    corrections: DataFrame,
    tables_dir: str,
) -> None:
    """Write ``logs`` with ``late_exports`` and ``corrections`` applied, or update the existing copy.

    Corrections tend to affect every week, so a copy written first would be fully rewritten. Late
    rows are therefore staged in ``late_logs``, and the merge writes all rows at once. That write
    uses the load's last batch ID, so a later run resumes loading from that batch.
    """
    table_exists = weekly_log_table(spark, tables_dir).exists()
    loader = LogLoad(
        spark, tables_dir, into="user_logs" if table_exists else "late_logs"
    )
    loader.run(late_exports)
    initial_logs = (
        None
        if table_exists
        else logs.unionByName(prepared_like(logs, loader.table.read()))
    )
    merge_corrections(
        spark, corrections, tables_dir, initial_logs, loader.table.last_batch()
    )


def compare_reports(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return both digests' metrics per report and subject, marked as added, removed or kept.

    If a report lists a subject more than once, the maximum value is used.
    """
    is_new = col("is_new")
    combined = published.withColumn("is_new", lit(False)).union(
        restated.withColumn("is_new", lit(True))
    )
    status = when(bool_and(is_new), "added").when(bool_or(is_new), "kept")
    return combined.groupBy("report", "subject").agg(
        status.otherwise("removed").alias("status"),
        F.max(when(~is_new, col("figure"))).alias("published_figure"),
        F.max(when(is_new, col("figure"))).alias("restated_figure"),
    )
