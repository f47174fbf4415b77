"""Incrementally maintain a summary per course and week from batches of events."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, trunc

from termlens.operators.events import filter_course_events, with_week
from termlens.operators.joins import skew_aware_join
from termlens.operators.rows import sum_per_key
from termlens.schema import LOG_KEY
from termlens.sources.event_ledger import EventDeduplicationStore
from termlens.sources.stored import open_streaming_table, get_partition_values
from termlens.sources.workspace import materialize

_KEY = ["courseid", "num_week"]
_INPUT_COLUMNS = ["event_id", "courseid", "userid", "occurred_at", "received_at"]


class WeeklySummary:
    """Counts of ``events`` and distinct ``students`` per course and week, stored under ``target``.

    Distinct counts are not additive across batches, so event counts per student, course and week
    are stored too. Each batch reads only the week partitions that contain its new events, and
    writes updated counts only for the affected courses.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._ledger = EventDeduplicationStore(spark, f"{target}/seen_events")
        sum_events = partial(sum_per_key, measures=["events"])
        self._attendance = open_streaming_table(
            spark, f"{target}/attendance", sum_events, col("num_week")
        )
        self.table = open_streaming_table(
            spark, f"{target}/weekly_summary", combine=_latest_counts
        )

    def update(self, events: DataFrame, batch_id: str) -> None:
        """Apply a batch of events. Replaying it is a no-op, even under a different batch ID."""
        # After a failure, the deduplication store may hold events not yet counted in the summary.
        if (
            last_batch_id := self._ledger.table.last_batch()
        ) != self.table.last_batch():
            self._recount(self._ledger.table.read_batch(last_batch_id), last_batch_id)
        if not self.table.holds(batch_id):
            course_events = with_week(filter_course_events(events)).select(
                "event_id", "received_at", *LOG_KEY
            )
            self._recount(self._ledger.admit(course_events, batch_id), batch_id)

    def _recount(self, new_events: DataFrame, batch_id: str) -> None:
        self._attendance.add(
            new_events.select(*LOG_KEY, lit(1).alias("events")), batch_id
        )
        affected_keys = self._attendance.read_batch(batch_id).select(_KEY)
        week = col("num_week")
        affected_weeks = get_partition_values(affected_keys, week)
        attendance = self._attendance.changes(affected_weeks).filter(
            week.isin(affected_weeks)
        )
        updated_counts = (
            skew_aware_join(attendance, affected_keys.distinct(), _KEY, "left_semi")
            .groupBy(_KEY)
            .agg(
                F.sum("events").alias("events"),
                count_distinct("userid").alias("students"),
            )
        )
        self.table.add(updated_counts, batch_id)


def monthly_batches(events: DataFrame) -> Iterator[tuple[DataFrame, str]]:
    """Yield (events, batch ID) pairs, one per calendar month of ``received_at``, oldest first."""
    month = trunc("received_at", "month").cast("string")
    partitioned_events = materialize(
        events.select(*_INPUT_COLUMNS, month.alias("month")), partition_by="month"
    )
    for (batch_id,) in sorted(partitioned_events.select("month").distinct().collect()):
        yield partitioned_events.filter(col("month") == batch_id), batch_id


def _latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest counts per key. Counts never decrease, so the maximum is the latest."""
    return counts.groupBy(_KEY).agg(
        *(F.max(name).alias(name) for name in ("events", "students"))
    )
