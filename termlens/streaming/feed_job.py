"""Base class for streaming jobs, providing checkpointing, triggers and idempotent writes."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termlens.sources.stored import (
    CombineFunction,
    SingleWriterCache,
    StoredTable,
    open_streaming_table,
)


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``target``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Stored tables skip
    batches that are already committed, so no data is lost or duplicated wherever the job stopped.

    Table contents depend on the job's parameters, so changing them requires a new target.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def stored(
        self,
        name: str,
        combine: CombineFunction | None = None,
        part: Column | None = None,
    ) -> StoredTable:
        """Open the named table under the job's target directory."""
        return open_streaming_table(self.spark, f"{self.target}/{name}", combine, part)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream. Unlike in ``apply``, these steps push down to the scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its stored tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"5 minutes"``. Without it, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer_cache = SingleWriterCache()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with writer_cache.turn():
                self.apply(batch_df, f"batch{batch_id}")

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.target}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
