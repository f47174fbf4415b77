"""Streaming jobs that ingest and aggregate weekly log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from termlens.operators.logs import with_depart_id, with_department
from termlens.plans.log_load import faulty_log_records, sound_log_records
from termlens.schema import USER_LOGS
from termlens.sources.csv_records import typed_rows
from termlens.streaming.feed_job import StreamingJob


class LogIngest(StreamingJob):
    """Ingest CSV records, validating each one so that an invalid record never fails the stream."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.logs = self.stored("user_logs")
        self.quarantine = self.stored("quarantine")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        self.quarantine.add(faulty_log_records(batch_df), batch)
        self.logs.add(
            with_depart_id(typed_rows(sound_log_records(batch_df), USER_LOGS)), batch
        )

    def result(self) -> DataFrame:
        """Return each file's stored and quarantined row counts and its total stored events."""
        stored_counts = (
            self.logs.read()
            .groupBy("file_name")
            .agg(count("*").alias("stored_rows"), F.sum("s_all").alias("total_events"))
        )
        quarantined = self.quarantine.read()
        quarantined_counts = quarantined.groupBy("file_name").agg(
            count("*").alias("quarantined_rows")
        )
        summary = stored_counts.join(quarantined_counts, "file_name", "full").fillna(0)
        return summary.select(
            "file_name", "stored_rows", "quarantined_rows", "total_events"
        )


class DepartmentActivity(StreamingJob):
    """Aggregate row and event counts by department name and week.

    The state is one row per known department and week; all unmatched codes share the null id. It
    does not grow with the number of students, so it is kept in Spark's state store and every batch
    writes the complete result.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, target: str, departments: DataFrame):
        super().__init__(spark, target)
        self._departments = departments
        self.activity = self.stored("department_activity")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_department(stream_df, self._departments.select("id"), "left")
            .groupBy("id", "num_week")
            .agg(
                count("*").alias("rows"),
                F.sum("s_all").alias("events"),
                count("s_all").alias("values"),
            )
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        activity_by_name = (
            batch_df.join(self._departments, "id", "left")
            .groupBy("department_name", "num_week")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("events").alias("total_events"),
                try_divide(F.sum("events"), F.sum("values")).alias("avg_events"),
            )
        )
        # Write even on replay: Spark commits its state only when the batch is consumed.
        self.activity.replace(activity_by_name)

    def result(self) -> DataFrame:
        return self.activity.read()
