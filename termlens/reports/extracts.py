"""Row-level extracts, summary metrics and intermediate results behind the term reports.

Analysts use these to validate a report or export its input. Each extract takes a SparkSession
and a data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_distinct,
    desc_nulls_last,
    lit,
)

from termlens.functions.codes import EXCELLENT, funding_label, is_grade
from termlens.functions.numbers import mean_half_even
from termlens.operators.logs import with_depart_id, with_department, with_numeric_means
from termlens.operators.rows import filter_not_null
from termlens.reports import term
from termlens.schema import LOG_KEY, MEAN_COLUMNS
from termlens.sources.tables import read_logs, read_logs_and_departments

PREVIEW_ROWS = 10


def preview(rows: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows, sorted by all columns for a deterministic result."""
    return rows.orderBy(*map(asc_nulls_last, rows.columns)).limit(count)


def log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and event totals of ten arbitrary log rows, avoiding a full scan."""
    return read_logs(spark, data_dir).select(*LOG_KEY, "s_all").limit(PREVIEW_ROWS)


def enriched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows of the enriched view to spot-check a load."""
    return preview(term.enrich_logs(*read_logs_and_departments(spark, data_dir)))


def averages_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows of the five parsed weekly means to spot-check the cleaning."""
    return preview(with_numeric_means(read_logs(spark, data_dir)).select(MEAN_COLUMNS))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two post-load audit counts from the current tables."""
    logs, departments = read_logs_and_departments(spark, data_dir)
    return term.compute_load_counts(with_depart_id(logs), departments)


def attendance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's student, course and week, using the report column names."""
    logs = read_logs(spark, data_dir)
    return logs.select("userid", "courseid", col("num_week").alias("week_number"))


def labelled_attendance_rows(
    spark: SparkSession, data_dir: str, label: str = "user_logs"
) -> DataFrame:
    """Return ``attendance_rows`` with a literal ``info`` column to identify the source in a union."""
    return attendance_rows(spark, data_dir).withColumn("info", lit(label))


def department_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's raw department code and parsed integer id."""
    return with_depart_id(read_logs(spark, data_dir)).select(
        *LOG_KEY, "depart", "depart_id"
    )


def numeric_mean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's five weekly means parsed as numbers."""
    return with_numeric_means(read_logs(spark, data_dir)).select(
        *LOG_KEY, *MEAN_COLUMNS
    )


def funding_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's funding code and label."""
    return read_logs(spark, data_dir).select(
        *LOG_KEY, "name_osno", funding_label().alias("funding")
    )


def excellent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of log rows with the top grade."""
    return (
        read_logs(spark, data_dir)
        .filter(col("namer_level") == str(EXCELLENT))
        .select(LOG_KEY)
    )


def graded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of log rows with a valid grade."""
    return read_logs(spark, data_dir).filter(is_grade()).select(LOG_KEY)


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of log rows with an integer department code, including unknown departments."""
    return filter_not_null(
        with_depart_id(read_logs(spark, data_dir)), "depart_id"
    ).select(LOG_KEY)


def rows_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's key and department name; the name is null for unmatched rows."""
    enriched_logs = with_department(*read_logs_and_departments(spark, data_dir), "left")
    return enriched_logs.select(*LOG_KEY, "department_name")


def rows_of_listed_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and department name of each log row that matches a known department."""
    matched_logs = with_department(*read_logs_and_departments(spark, data_dir))
    return matched_logs.select(*LOG_KEY, "department_name")


def peak_week_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of log rows in the term's peak week."""
    return term.filter_to_peak_week(read_logs(spark, data_dir)).select(LOG_KEY)


def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows."""
    return read_logs(spark, data_dir).agg(F.count("*").alias("row_count"))


def student_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct students in the log."""
    return read_logs(spark, data_dir).agg(
        count_distinct("userid").alias("student_count")
    )


def mean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean events per log row over the whole term."""
    return read_logs(spark, data_dir).agg(avg("s_all").alias("avg_events"))


def students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct students per course."""
    logs_by_course = read_logs(spark, data_dir).groupBy("courseid")
    return logs_by_course.agg(count_distinct("userid").alias("student_count"))


def events_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total events per course."""
    return (
        read_logs(spark, data_dir)
        .groupBy("courseid")
        .agg(F.sum("s_all").alias("total_events"))
    )


def mean_events_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean events per log row for each course."""
    return (
        read_logs(spark, data_dir)
        .groupBy("courseid")
        .agg(avg("s_all").alias("avg_events"))
    )


def rounded_mean_events_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``mean_events_per_course`` rounded half-even to two decimals for display."""
    rounded_mean = mean_half_even(F.sum("s_all"), F.count("s_all"))
    return (
        read_logs(spark, data_dir)
        .groupBy("courseid")
        .agg(rounded_mean.alias("avg_events_shown"))
    )


def weekly_means_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean activity per funding code and week."""
    return (
        read_logs(spark, data_dir)
        .groupBy("name_osno", "num_week")
        .agg(*term.build_funding_mean_exprs())
    )


def weekly_totals_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total events per week, sorted by week."""
    return term.compute_weekly_totals(read_logs(spark, data_dir)).orderBy(
        asc_nulls_last("num_week")
    )


def weekly_totals_busiest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total events per week, sorted by total descending."""
    totals = term.compute_weekly_totals(read_logs(spark, data_dir))
    return totals.orderBy(desc_nulls_last("total_events"), asc_nulls_last("num_week"))


def peak_week_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term's peak week and its event total."""
    return term.find_peak_week(read_logs(spark, data_dir))


def peak_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term's peak week number."""
    return peak_week_total(spark, data_dir).select("num_week")


def peak_week_events_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total events per course in the term's peak week."""
    peak_week_logs = term.filter_to_peak_week(read_logs(spark, data_dir))
    return peak_week_logs.groupBy("num_week", "courseid").agg(
        F.sum("s_all").alias("total_events")
    )


def shared_course_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of courses that belong to more than one department."""
    return term.find_shared_courses(read_logs(spark, data_dir))


def courses_by_department_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses by their number of distinct department codes, including zero."""
    department_counts = term.count_departments_per_course(read_logs(spark, data_dir))
    return department_counts.groupBy("department_count").agg(
        F.count("*").alias("course_count")
    )


def course_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department names of each course with at least one known department."""
    return term.get_course_departments(
        *read_logs_and_departments(spark, data_dir)
    ).drop("shared")


def rows_per_department_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched view and count rows per department name (null for unmatched rows)."""
    view = term.publish_enriched_view(*read_logs_and_departments(spark, data_dir))
    return view.groupBy("department_name").agg(F.count("*").alias("row_count"))
