"""Streaming jobs that aggregate portal event counts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termlens.operators.events import (
    WEEK_GRACE_PERIOD,
    count_by_week,
    filter_course_events,
    is_late_event,
    filter_student_events,
    with_kind,
    with_week,
)
from termlens.operators.ranking import top_n_per_group
from termlens.operators.rows import sum_per_key
from termlens.schema import COUNTER_COLUMNS
from termlens.sources.event_ledger import EventDeduplicationStore
from termlens.sources.stored import get_partition_values
from termlens.streaming.feed_job import StreamingJob


class WeeklyRollup(StreamingJob):
    """Maintain the five weekly counters per course and student.

    A week closes ``grace`` after it ends, and events that the portal received from then on are
    routed to ``late_events``. Lateness is based on ``received_at`` rather than processing time, so
    an outage or replay never closes a week early.
    """

    def __init__(
        self, spark: SparkSession, target: str, grace: timedelta = WEEK_GRACE_PERIOD
    ):
        super().__init__(spark, target)
        self._grace = grace
        self._ledger = EventDeduplicationStore(spark, f"{target}/seen_events")
        self.counters = self.stored(
            "weekly_counters", partial(sum_per_key, measures=COUNTER_COLUMNS)
        )
        self.late_events = self.stored("late_events")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_course_events(stream_df).drop("detail")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        events = self._ledger.admit(batch_df, batch)
        is_late = is_late_event(self._grace)
        self.late_events.add(events.filter(is_late), batch)
        self.counters.add(
            count_by_week(with_kind(with_week(events.filter(~is_late)))), batch
        )

    def result(self) -> DataFrame:
        return self.counters.read()


class StudentLeaderboard(StreamingJob):
    """Publish each week's top ``places`` students by event count after every batch.

    Totals only increase, so a student cannot enter the leaderboard without a new event. Each update
    therefore ranks only the students on the previous leaderboard or in the current batch.
    """

    _KEY = ["num_week", "userid"]

    def __init__(self, spark: SparkSession, target: str, places: int = 10):
        super().__init__(spark, target)
        self._places = places
        self._ledger = EventDeduplicationStore(spark, f"{target}/seen_events")
        self._add_up = partial(sum_per_key, measures=["total_logs"])
        self._totals = self.stored("weekly_totals", self._add_up, part=col("num_week"))
        self.board = self.stored("leaderboard")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_week(filter_student_events(stream_df)).select(
            "event_id", "received_at", *self._KEY
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        events = self._ledger.admit(batch_df, batch)
        self._totals.add(
            events.groupBy(self._KEY).agg(count("*").alias("total_logs")), batch
        )
        candidates = self._contenders(self._totals.read_batch(batch))
        leaderboard = top_n_per_group(
            candidates, ["num_week"], "total_logs", "userid", self._places
        )
        self.board.replace(
            leaderboard.select("num_week", "place", "userid", "total_logs"), batch
        )

    def result(self) -> DataFrame:
        return self.board.read()

    def _contenders(self, deltas: DataFrame) -> DataFrame:
        """Return current totals for the students who have new events or are on the leaderboard."""
        if not self.board.exists():
            return deltas
        partial_totals = self._totals.changes(
            get_partition_values(deltas, col("num_week"))
        )
        affected_totals = partial_totals.join(deltas, self._KEY, "left_semi")
        candidates = self._add_up(affected_totals).unionByName(
            self.board.read().drop("place")
        )
        return candidates.groupBy(self._KEY).agg(
            F.max("total_logs").alias("total_logs")
        )
