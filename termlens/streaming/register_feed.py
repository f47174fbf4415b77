"""Streaming job that upserts enrolments from the registrar's change log."""

from pyspark.sql import DataFrame, SparkSession

from termlens.reports.register import current_enrolments
from termlens.schema import ATTRIBUTE_COLUMNS, ENROLMENT_KEY
from termlens.streaming.feed_job import StreamingJob


class EnrolmentUpsert(StreamingJob):
    """Upsert each enrolment's state. A record with an earlier effective time never replaces it."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.enrolments = self.stored("enrolments", combine=current_enrolments)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *ENROLMENT_KEY, "record_id", *ATTRIBUTE_COLUMNS, "effective_at"
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        self.enrolments.add(batch_df, batch)

    def result(self) -> DataFrame:
        return self.enrolments.read()
