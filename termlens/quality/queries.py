"""Audit entry points, each taking a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.rules import constraint_violations
from termlens.quality import deliveries, log_audits, register
from termlens.schema import LOG_KEY
from termlens.sources.tables import (
    read_events,
    read_logs,
    read_logs_and_departments,
    read_table,
)


def log_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and string lengths for every log column."""
    return log_audits.profile_columns(read_logs(spark, data_dir))


def log_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows that violate each data dictionary rule."""
    return log_audits.audit_rules(read_logs(spark, data_dir))


def log_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the log against its primary key and a NOT NULL constraint on ``s_all``."""
    return constraint_violations(
        read_logs(spark, data_dir), key=LOG_KEY, not_null=["s_all"]
    )


def department_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify department codes as missing, unreadable, orphan or matched, with row counts."""
    return log_audits.audit_department_codes(
        *read_logs_and_departments(spark, data_dir)
    )


def enrolment_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments whose weekly rows conflict on grade, department or another attribute."""
    return log_audits.find_attribute_conflicts(read_logs(spark, data_dir))


def supplied_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplied weekly means that do not match the means recomputed from the counters."""
    return log_audits.audit_supplied_means(read_logs(spark, data_dir))


def missing_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each enrolment's weekly log that need to be re-exported."""
    return log_audits.find_week_gaps(read_logs(spark, data_dir))


def event_enrolment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments with no activity, and activity with no matching enrolment."""
    enrolment_records = read_table(spark, data_dir, "enrolment_records")
    return register.reconcile_events(read_events(spark, data_dir), enrolment_records)


def lookalike_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments with visually confusable names and count the log rows of each."""
    return log_audits.find_confusable_departments(
        *read_logs_and_departments(spark, data_dir)
    )


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that duplicate another file's records and would load them twice."""
    return deliveries.find_duplicate_files(
        read_table(spark, data_dir, "log_csv_records")
    )


def event_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and duplicate deliveries per week, to help choose the grace period."""
    return deliveries.compute_delivery_lag(read_events(spark, data_dir))
