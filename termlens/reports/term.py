"""Standard end-of-term reports.

All reports take the log as loaded. They deliberately identify departments by string code, integer
id or name, depending on what each report measures.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    collect_set,
    count_distinct,
    desc,
    isnotnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from termlens.functions.codes import funding_label, parse_grade, is_grade
from termlens.functions.numbers import mean_half_even, has_multiple_values
from termlens.operators.logs import numeric_mean, with_department, with_department_key
from termlens.operators.ranking import top_n
from termlens.operators.rows import filter_not_null

ENRICHED_VIEW = "enriched_user_logs"

# Counters used to compare state-funded and fee-paying students.
FUNDING_COUNTERS = ["s_all", "s_course_viewed", "s_q_attempt_viewed"]


def build_funding_mean_exprs(mean_fn: Callable[[str], Column] = avg) -> list[Column]:
    """Build a mean expression aliased ``avg_<counter>`` for each of ``FUNDING_COUNTERS``."""
    return [mean_fn(counter).alias(f"avg_{counter}") for counter in FUNDING_COUNTERS]


def compute_weekly_sums(logs: DataFrame) -> DataFrame:
    """Sum activity per week and funding code, with non-null counts as ``<column>_count``.

    ``average_activity``, ``weekly_average_events`` and
    ``peak_week_by_funding`` return the same means from this aggregate as from the raw log.
    """
    columns = [*FUNDING_COUNTERS, "s_all_avg"]
    return (
        logs.withColumn("s_all_avg", numeric_mean(logs, "s_all_avg"))
        .groupBy("num_week", "name_osno")
        .agg(
            *(F.sum(column).alias(column) for column in columns),
            *(F.count(column).alias(f"{column}_count") for column in columns),
        )
    )


def _count(logs: DataFrame, column: str) -> Column:
    """Count a column's non-null values from either the raw log or ``compute_weekly_sums`` output."""
    count_column = f"{column}_count"
    return F.sum(count_column) if count_column in logs.columns else F.count(column)


def _mean(logs: DataFrame, column: str) -> Column:
    return try_divide(F.sum(column), _count(logs, column))


def enrich_logs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each log row's student, course and department name (null for unmatched rows)."""
    enriched_logs = with_department(logs, departments, "left")
    return enriched_logs.select("userid", "courseid", "department_name")


def publish_enriched_view(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Create or replace the temp view of ``enrich_logs`` output and return it as a DataFrame."""
    enrich_logs(logs, departments).createOrReplaceTempView(ENRICHED_VIEW)
    return logs.sparkSession.table(ENRICHED_VIEW)


def compute_load_counts(keyed_logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Return labelled counts of departments and of log rows with a non-null ``depart_id``."""

    def count_rows(df: DataFrame, label: str) -> DataFrame:
        return df.agg(lit(label).alias("info"), F.count("*").alias("row_count"))

    return count_rows(departments, "Departments loaded:").unionByName(
        count_rows(filter_not_null(keyed_logs, "depart_id"), "User logs updated:")
    )


def average_activity(logs: DataFrame) -> DataFrame:
    """Average ``s_all_avg``, skipping unparseable values and counting them as ``unreadable_values``."""
    parsed_logs = logs.withColumns(
        {"supplied": col("s_all_avg"), "s_all_avg": numeric_mean(logs, "s_all_avg")}
    )
    return parsed_logs.agg(
        _mean(parsed_logs, "s_all_avg").alias("average_activity"),
        (F.count("supplied") - F.count("s_all_avg")).alias("unreadable_values"),
    )


def count_departments(logs: DataFrame) -> DataFrame:
    """Count distinct department codes as strings, so ``1`` and ``01`` count separately."""
    return logs.agg(count_distinct("depart").alias("department_count"))


def count_departments_per_course(logs: DataFrame) -> DataFrame:
    """Count distinct department codes per course, compared as strings."""
    return logs.groupBy("courseid").agg(
        count_distinct("depart").alias("department_count")
    )


def courses_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count courses per department name, sorted descending. Shared courses count under each name."""
    return (
        with_department(logs, departments)
        .groupBy("department_name")
        .agg(count_distinct("courseid").alias("course_count"))
        .orderBy(desc("course_count"), "department_name")
    )


def find_shared_courses(logs: DataFrame) -> DataFrame:
    """Find courses with more than one department id, including unknown departments."""
    courses = (
        with_department_key(logs)
        .groupBy("courseid")
        .agg(has_multiple_values("id").alias("shared"))
    )
    return courses.filter("shared").select("courseid")


def count_shared_courses(logs: DataFrame) -> DataFrame:
    """Count the courses returned by ``find_shared_courses``."""
    return find_shared_courses(logs).agg(F.count("*").alias("shared_course_count"))


def get_course_departments(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """List each course's known departments by name, flagging it as ``shared`` if their ids differ."""
    # The collected set is bounded by the size of the departments table.
    department_names = array_join(sort_array(collect_set("department_name")), ", ")
    return (
        with_department(logs.select("courseid", "depart").distinct(), departments)
        .groupBy("courseid")
        .agg(
            department_names.alias("departments"),
            has_multiple_values("id").alias("shared"),
        )
    )


def get_shared_course_departments(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """List the departments that co-teach each shared course, sorted by course id."""
    shared_courses = get_course_departments(logs, departments).filter("shared")
    return shared_courses.select("courseid", "departments").orderBy(
        asc_nulls_last("courseid")
    )


def grade_distribution(logs: DataFrame) -> DataFrame:
    """Count distinct students per grade across courses. A student can count under several grades."""
    return (
        logs.filter(is_grade())
        .groupBy("namer_level")
        .agg(count_distinct("userid").alias("student_count"))
        .orderBy("namer_level")
    )


def get_most_active_students(logs: DataFrame, count: int = 1) -> DataFrame:
    """Return the top ``count`` students by total events across all courses and weeks."""
    totals = (
        filter_not_null(logs, "userid")
        .groupBy("userid")
        .agg(F.sum("s_all").alias("total_logs"))
    )
    return top_n(totals, "total_logs", "userid", count)


def weekly_average_events(logs: DataFrame) -> DataFrame:
    """Compute mean events per log row for each week, both unrounded and rounded to two decimals."""
    rounded_mean = mean_half_even(F.sum("s_all"), _count(logs, "s_all"))
    return (
        logs.groupBy("num_week")
        .agg(
            _mean(logs, "s_all").alias("avg_events"),
            rounded_mean.alias("avg_events_shown"),
        )
        .orderBy(asc_nulls_last("num_week"))
    )


def get_top_departments_by_grade(
    logs: DataFrame, departments: DataFrame, grade: int, count: int = 1
) -> DataFrame:
    """Return the top ``count`` department names by number of students who received ``grade``."""
    student_counts = (
        with_department(logs.filter(col("namer_level") == str(grade)), departments)
        .groupBy("department_name")
        .agg(count_distinct("userid").alias("student_count"))
    )
    return top_n(student_counts, "student_count", "department_name", count)


def compute_weekly_totals(logs: DataFrame) -> DataFrame:
    """Compute total events per week."""
    return logs.groupBy("num_week").agg(F.sum("s_all").alias("total_events"))


def find_peak_week(logs: DataFrame) -> DataFrame:
    """Return the single week with the most events, along with its event total."""
    return top_n(
        compute_weekly_totals(filter_not_null(logs, "num_week")),
        "total_events",
        "num_week",
    )


def filter_to_peak_week(logs: DataFrame) -> DataFrame:
    """Filter logs to the peak week. Unlike a join, a scalar subquery allows predicate pushdown."""
    return logs.filter(
        col("num_week") == find_peak_week(logs).select("num_week").scalar()
    )


def peak_week_by_funding(logs: DataFrame) -> DataFrame:
    """Compute mean activity per funding code in the peak week. Labels are applied after grouping."""
    grouped_logs = filter_to_peak_week(logs).groupBy("name_osno", "num_week")
    means = grouped_logs.agg(*build_funding_mean_exprs(partial(_mean, logs)))
    labelled_means = means.withColumn("name_osno", funding_label())
    return labelled_means.withColumnRenamed("num_week", "week_number")


def find_most_shared_course(logs: DataFrame) -> DataFrame:
    """Return the single course with the most department codes, along with its department count."""
    return top_n(
        count_departments_per_course(filter_not_null(logs, "courseid")),
        "department_count",
        "courseid",
    )


def most_shared_course_grade(
    logs: DataFrame, course: DataFrame | None = None
) -> DataFrame:
    """Compute the mean grade of the course with the most department codes.

    Rows are deduplicated by student and grade, so extra weeks add no weight. Pass a precomputed
    ``find_most_shared_course`` result as ``course`` to reuse it.
    """
    course = find_most_shared_course(logs) if course is None else course
    student_grade = when(isnotnull("userid"), parse_grade())
    return (
        logs.join(broadcast(course), "courseid")
        .select("courseid", "department_count", "userid", student_grade.alias("vote"))
        .distinct()
        .groupBy("courseid", "department_count")
        .agg(avg("vote").alias("avg_grade"))
    )
