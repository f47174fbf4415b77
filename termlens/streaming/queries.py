"""Entry points that run each streaming job from a Spark session and a data directory.

Each streams all available data from a source table and returns the stored result. Given the
``target`` of an earlier call, it resumes from that checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from termlens.sources.tables import read_table, stream_table
from termlens.sources.workspace import make_unique_path
from termlens.streaming.event_counts import StudentLeaderboard, WeeklyRollup
from termlens.streaming.log_feed import DepartmentActivity, LogIngest
from termlens.streaming.presence import InactivityAlerts, StudySessions
from termlens.streaming.register_feed import EnrolmentUpsert


def stream_log_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load incoming CSV records into the log table, quarantining invalid ones."""
    job = LogIngest(spark, target or make_unique_path(spark, "log-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "log_csv_records"))


def stream_department_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update weekly activity per department name as log rows arrive."""
    departments = read_table(spark, data_dir, "departments")
    job = DepartmentActivity(
        spark, target or make_unique_path(spark, "activity"), departments
    )
    return job.catch_up(stream_table(spark, data_dir, "user_logs"))


def stream_enrolment_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each enrolment's current grade, department and funding."""
    job = EnrolmentUpsert(spark, target or make_unique_path(spark, "enrolments"))
    return job.catch_up(stream_table(spark, data_dir, "enrolment_records"))


def stream_weekly_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate events into weekly counters, closing each week three days after it ends."""
    job = WeeklyRollup(spark, target or make_unique_path(spark, "rollup"))
    return job.catch_up(stream_table(spark, data_dir, "portal_events"))


def stream_student_leaderboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of each week's ten most active students."""
    job = StudentLeaderboard(spark, target or make_unique_path(spark, "leaderboard"))
    return job.catch_up(stream_table(spark, data_dir, "portal_events"))


def stream_study_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group each student's incoming events into study sessions."""
    job = StudySessions(spark, target or make_unique_path(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "portal_events"))


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Alert on students who are inactive in a course for over two weeks."""
    job = InactivityAlerts(spark, target or make_unique_path(spark, "alerts"))
    return job.catch_up(stream_table(spark, data_dir, "portal_events"))
