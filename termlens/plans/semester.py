"""End-of-term job: prepare the log, then compute and write the thirteen term reports."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, when

from termlens.functions.codes import EXCELLENT, FAIL, GRADES, parse_grade
from termlens.operators.logs import (
    with_depart_id,
    with_department_key,
    with_numeric_means,
)
from termlens.operators.rows import union_all
from termlens.reports import term
from termlens.schema import ENROLMENT_KEY
from termlens.sources.stored import StoredTable
from termlens.sources.tables import require_table
from termlens.sources.workspace import materialize

# Each report's source columns for the digest's (subject, figure) pair.
_DIGEST_COLUMNS = {
    "average_activity": (None, "average_activity"),
    "department_count": (None, "department_count"),
    "departments_per_course": ("courseid", "department_count"),
    "courses_per_department": ("department_name", "course_count"),
    "shared_course_count": (None, "shared_course_count"),
    "shared_course_departments": ("courseid", None),
    "grade_distribution": ("namer_level", "student_count"),
    "most_active_student": ("userid", "total_logs"),
    "weekly_average_events": ("num_week", "avg_events"),
    "top_department_excellent": ("department_name", "student_count"),
    "top_department_failing": ("department_name", "student_count"),
    "peak_week_by_funding": ("name_osno", "avg_s_all"),
    "most_shared_course_grade": ("courseid", "avg_grade"),
}


def term_reports(logs: DataFrame, departments: DataFrame) -> dict[str, DataFrame]:
    """Return the thirteen term reports, keyed by name.

    They share four aggregates of the log, each computed in one scan of only the columns it needs.
    Fewer aggregates with more grouping keys would shuffle more data and use more memory.
    """
    course_departments = with_depart_id(
        materialize(logs.select("courseid", "depart").distinct())
    )
    weekly_sums = materialize(term.compute_weekly_sums(logs))
    extreme_grades = _materialize_extreme_grades(logs)
    most_shared_course = materialize(term.find_most_shared_course(course_departments))
    student_totals = materialize(_aggregate_student_totals(logs, most_shared_course))
    grades = student_totals.withColumn("namer_level", explode("grades"))
    return {
        "average_activity": term.average_activity(weekly_sums).drop(
            "unreadable_values"
        ),
        "department_count": term.count_departments(course_departments),
        "departments_per_course": term.count_departments_per_course(course_departments),
        "courses_per_department": term.courses_per_department(
            course_departments, departments
        ),
        "shared_course_count": term.count_shared_courses(course_departments),
        "shared_course_departments": term.get_shared_course_departments(
            course_departments, departments
        ),
        "grade_distribution": term.grade_distribution(grades),
        "most_active_student": term.get_most_active_students(student_totals),
        "weekly_average_events": term.weekly_average_events(weekly_sums),
        "top_department_excellent": term.get_top_departments_by_grade(
            extreme_grades, departments, EXCELLENT
        ),
        "top_department_failing": term.get_top_departments_by_grade(
            extreme_grades, departments, FAIL
        ),
        "peak_week_by_funding": term.peak_week_by_funding(weekly_sums),
        "most_shared_course_grade": term.most_shared_course_grade(
            grades, most_shared_course
        ),
    }


def _materialize_extreme_grades(logs: DataFrame) -> DataFrame:
    """Materialize the distinct (student, department, grade) rows for the best and worst grades."""
    filtered_logs = with_department_key(
        logs.filter(col("namer_level").isin(str(EXCELLENT), str(FAIL)))
    )
    extreme_grades = materialize(
        filtered_logs.select("userid", "id", parse_grade().alias("grade")).distinct()
    )
    return extreme_grades.selectExpr(
        "userid", "id AS depart_id", "string(grade) AS namer_level"
    )


def _aggregate_student_totals(logs: DataFrame, course: DataFrame) -> DataFrame:
    """Aggregate ``s_all`` and ``grades`` per student, for one ``course`` and for all others combined.

    Grades the student did not receive are null in the array. The combined row has a null ``courseid``.
    """
    in_course = col("courseid") == course.select("courseid").scalar()
    received_grades = (
        when(bool_or(col("namer_level") == grade), grade) for grade in map(str, GRADES)
    )
    return (
        logs.withColumn("courseid", when(in_course, col("courseid")))
        .groupBy(ENROLMENT_KEY)
        .agg(F.sum("s_all").alias("s_all"), array(*received_grades).alias("grades"))
    )


def run_semester_reports(
    spark: SparkSession, data_dir: str, output_dir: str, max_workers: int = 8
) -> DataFrame:
    """Write each term report to its own directory under ``output_dir``, replacing earlier output.

    Returns a digest with one ``(report, subject, figure)`` row for each report row written.

    The prepared log is not written out, since the reports need only four aggregates of it. Up to
    ``max_workers`` reports run concurrently so that small final stages do not leave the cluster idle.
    """
    logs = with_numeric_means(
        with_depart_id(require_table(spark, data_dir, "user_logs"))
    )
    departments = require_table(spark, data_dir, "departments")
    reports = term_reports(logs, departments)

    def column_or_null(name: str | None) -> Column:
        return col(name) if name else lit(None)

    def write_report(name: str) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/{name}")
        table.replace(reports[name])
        subject, figure = map(column_or_null, _DIGEST_COLUMNS[name])
        return table.read().select(
            lit(name).alias("report"),
            subject.cast("string").alias("subject"),
            figure.cast("double").alias("figure"),
        )

    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per report so that each gets its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in reports
        ]
        return union_all(future.result() for future in futures)
