"""Entry points for the estimates and models, each taking a Spark session and a data directory.

Sketches and trained models are saved under ``target``, or a unique path in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from termlens.models import (
    engagement,
    forecast,
    grade_effects,
    live_term,
    outcomes,
    sketches,
)
from termlens.sources.stored import StoredTable
from termlens.sources.tables import (
    read_events,
    read_logs,
    read_logs_and_departments,
    read_table,
)
from termlens.sources.workspace import make_unique_path


def approx_active_students(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store sketches and estimate each department's weekly and cumulative active students."""
    table = StoredTable(spark, target or make_unique_path(spark, "student-sketches"))
    table.replace(
        sketches.active_student_sketches(*read_logs_and_departments(spark, data_dir))
    )
    return sketches.active_students(table.read())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly median and upper percentiles of activity, to show skew the mean hides."""
    return sketches.activity_quantiles(read_logs(spark, data_dir))


def approx_busiest_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which courses put the most load on the portal in each week."""
    return sketches.busiest_courses(read_events(spark, data_dir))


def adjusted_course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate course means for an average student, separating strict grading from weak cohorts."""
    return grade_effects.adjusted_course_grades(read_logs(spark, data_dir))


def grade_activity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the grade on each activity type, controlling for the others."""
    return grade_effects.activity_regression(read_logs(spark, data_dir))


def predict_final_grade(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model on activity and study attributes, and predict final grades."""
    folder = target or make_unique_path(spark, "grade-model")
    return outcomes.predict_final_grade(read_logs(spark, data_dir), folder)


def failure_early_warning(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score each enrolment's failure risk early enough in the term to intervene."""
    folder = target or make_unique_path(spark, "risk-model")
    return outcomes.failure_early_warning(read_logs(spark, data_dir), folder)


def live_term_risk_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a failure-risk model on the completed term and score the current term's raw events."""
    folder = target or make_unique_path(spark, "live-risks")
    outcomes.failure_early_warning(read_logs(spark, data_dir), f"{folder}/model")
    live_tables = read_events(spark, data_dir), read_table(
        spark, data_dir, "enrolment_records"
    )
    return live_term.score_live_term(*live_tables, f"{folder}/model", folder)


def next_week_activity_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast next week's event count for each student and course."""
    folder = target or make_unique_path(spark, "forecast-model")
    return forecast.forecast_next_week(read_logs(spark, data_dir), folder)


def engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students by how their activity is distributed over the term."""
    return engagement.engagement_clusters(read_logs(spark, data_dir))
