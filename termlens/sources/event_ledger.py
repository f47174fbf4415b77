"""Deduplication of portal events across the micro-batches of a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date, unix_date

from termlens.sources.stored import open_streaming_table, get_partition_values


class EventDeduplicationStore:
    """A stored table of the distinct events that a job has seen.

    An event can be redelivered at any time, so no watermark could safely evict it from streaming
    state. This store keeps that state in Parquet instead of on the executors. Duplicates share the
    same ``received_at``, so the table is partitioned by day of receipt and each batch reads only
    the partitions for its own days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = open_streaming_table(spark, path, part=col("received_day"))

    def admit(self, events: DataFrame, batch: str) -> DataFrame:
        """Record and return the distinct events not seen in any earlier batch.

        A replayed batch returns the same events, so a job that stopped before processing them can
        resume safely.
        """
        if not self.table.holds(batch):
            events = events.withColumn(
                "received_day", unix_date(to_date("received_at"))
            )
            self.table.add(self._unseen(events), batch)
        return self.table.read_batch(batch).drop("received_day")

    def _unseen(self, events: DataFrame) -> DataFrame:
        if not self.table.exists():
            return events.distinct()
        day = col("received_day")
        days = get_partition_values(events, day)
        seen = self.table.changes(days).filter(day.isin(days))
        # Unlike an anti join, aggregation lets each task collapse duplicates before the shuffle.
        combined = events.unionByName(
            seen.withColumn("seen", lit(True)), allowMissingColumns=True
        )
        seen_counts = combined.groupBy(events.columns).agg(count("seen").alias("seen"))
        return seen_counts.filter(col("seen") == 0).drop("seen")
