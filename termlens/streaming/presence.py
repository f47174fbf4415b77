"""Streaming jobs that sessionize student activity and raise inactivity alerts.

A late event can merge two sessions or invalidate an alert. Both jobs therefore recompute the stored
rows that a batch can affect, and write retractions of the old rows together with the new ones.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from termlens.functions.clock import time_slot
from termlens.operators.events import filter_course_events, filter_student_events
from termlens.operators.joins import skew_aware_join
from termlens.operators.rows import net_rows, negate_counts
from termlens.operators.spans import merge_intervals
from termlens.schema import ENROLMENT_KEY
from termlens.sources.event_ledger import EventDeduplicationStore
from termlens.sources.stored import get_partition_values
from termlens.sources.workspace import materialize
from termlens.streaming.feed_job import StreamingJob

_DAY = timedelta(days=1)
_WEEK = timedelta(weeks=1)
_CROSS_WEEK_PARTITION = -1


class StudySessions(StreamingJob):
    """Group each student's events into sessions, split by gaps longer than ``max_gap``.

    The stored table has one row per session and course, so distinct courses can still be counted
    after two sessions merge. It is partitioned by week, with a separate partition for the few
    sessions that cross a week boundary. A batch reads only that partition and the weeks that its
    events can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        max_gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, target)
        self._max_gap = max_gap
        self._ledger = EventDeduplicationStore(spark, f"{target}/seen_events")
        start_week, end_week = (
            time_slot(col(name), _WEEK) for name in ("session_start", "session_end")
        )
        partition = when(start_week == end_week, start_week).otherwise(
            _CROSS_WEEK_PARTITION
        )
        self.sessions = self.stored(
            "session_courses", partial(net_rows, count="events"), partition
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_student_events(stream_df).select(
            "event_id", "received_at", *ENROLMENT_KEY, "occurred_at"
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        events = self._ledger.admit(batch_df, batch)
        event_time = col("occurred_at")
        intervals = (
            events.groupBy(
                *ENROLMENT_KEY, time_slot(event_time, self._max_gap).alias("slot")
            )
            .agg(
                F.min(event_time).alias("session_start"),
                F.max(event_time).alias("session_end"),
                count("*").alias("events"),
            )
            .drop("slot")
        )
        if self.sessions.exists():
            affected_sessions = self._within_reach(events)
            merged = self._merge(intervals.unionByName(affected_sessions))
            changes = merged.unionByName(negate_counts(affected_sessions, "events"))
        else:
            changes = self._merge(intervals)
        self.sessions.add(changes, batch)

    def result(self) -> DataFrame:
        """Return each session's start and end time, event count and distinct course count."""
        sessions = self.sessions.read().groupBy(
            "userid", "session_start", "session_end"
        )
        return sessions.agg(
            F.sum("events").alias("events"), count("courseid").alias("courses")
        )

    def _within_reach(self, events: DataFrame) -> DataFrame:
        """Return stored sessions within ``max_gap`` of the time range of a student's new events."""
        event_time = col("occurred_at")
        gap = lit(self._max_gap)
        time_bounds = events.groupBy("userid").agg(
            (F.min(event_time) - gap).alias("earliest"),
            (F.max(event_time) + gap).alias("latest"),
        )
        weeks = explode(
            sequence(
                time_slot(event_time - gap, _WEEK), time_slot(event_time + gap, _WEEK)
            )
        )
        stored = self.sessions.changes(
            {_CROSS_WEEK_PARTITION, *get_partition_values(events, weeks)}
        )
        overlapping = (
            skew_aware_join(stored, time_bounds, ["userid"])
            .filter("session_end >= earliest AND session_start <= latest")
            .drop("earliest", "latest")
        )
        return net_rows(overlapping, "events")

    def _merge(self, intervals: DataFrame) -> DataFrame:
        sessions = merge_intervals(
            intervals, ["userid"], "session_start", "session_end", self._max_gap
        )
        slot = time_slot(col("session_start"), self._max_gap)
        slot_counts = intervals.select(*ENROLMENT_KEY, slot.alias("slot"), "events")
        return slot_counts.join(sessions, ["userid", "slot"]).drop("slot")


class InactivityAlerts(StreamingJob):
    """Alert when a student is inactive in a course for over ``silence``, and record their return.

    The stored table has one row per activity period, including any alert that follows it. The clock
    is the maximum event time of the whole stream, so an alert can fire without a new event from
    that student.

    Periods are hash-partitioned into ``num_buckets`` by enrolment, and recent activity also
    registers a timer, partitioned by day. A batch reads only the timers that expire as the clock
    advances, and the buckets for those timers and for its own enrolments.
    """

    _SPELL = [*ENROLMENT_KEY, "first_seen", "last_seen"]

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        silence: timedelta = timedelta(days=14),
        num_buckets: int = 32,
    ):
        super().__init__(spark, target)
        self._silence = silence
        self._bucket = pmod(xxhash64(*ENROLMENT_KEY), lit(num_buckets))
        self.spells = self.stored(
            "active_spells", partial(net_rows, count="copies"), self._bucket
        )
        self._timers = self.stored("timers", part=time_slot(col("last_seen"), _DAY))
        self._clock = self.stored("clock")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_course_events(stream_df).select(*ENROLMENT_KEY, "occurred_at")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        event_time = col("occurred_at")
        intervals = materialize(
            batch_df.groupBy(*ENROLMENT_KEY, time_slot(event_time, self._silence))
            .agg(
                F.min(event_time).alias("first_seen"),
                F.max(event_time).alias("last_seen"),
            )
            .select(self._SPELL)
        )
        last_seen = col("last_seen")
        timeout = lit(self._silence)
        timestamps = intervals.select("last_seen")
        timestamps = (
            timestamps.union(self._clock.read()) if self._clock.exists() else timestamps
        )
        clock = timestamps.agg(F.max(last_seen).alias("last_seen"))
        max_event_time = clock.scalar()

        latest_activity = intervals.groupBy(ENROLMENT_KEY).agg(
            F.max(last_seen).alias("last_seen")
        )
        self._timers.add(
            latest_activity.filter(max_event_time - last_seen <= timeout), batch
        )
        if self._clock.exists():
            affected_keys = intervals.select(ENROLMENT_KEY).union(
                self._run_out(max_event_time)
            )
            stored = self.spells.changes(
                get_partition_values(affected_keys, self._bucket)
            )
            existing = net_rows(
                stored.join(affected_keys, ENROLMENT_KEY, "left_semi"), "copies"
            )
            updated = self._spells(
                intervals.unionByName(existing.select(self._SPELL)), max_event_time
            )
            changes = updated.unionByName(negate_counts(existing, "copies"))
        else:
            changes = self._spells(intervals, max_event_time)
        self.spells.add(changes, batch)
        # Advance the clock last so that a replayed batch expires the same timers.
        self._clock.replace(clock, batch)

    def result(self) -> DataFrame:
        """Return all alerts; ``returned_at`` is null while the student is still inactive."""
        alerts = self.spells.read().filter(isnotnull("alert_at"))
        return alerts.select(*ENROLMENT_KEY, "last_seen", "alert_at", "returned_at")

    def _run_out(self, max_event_time: Column) -> DataFrame:
        """Return enrolments whose timers expire between the stored clock and ``max_event_time``."""
        last_seen = col("last_seen")
        timeout = lit(self._silence)
        clock = self._clock.read()
        days = (
            time_slot(timestamp - timeout, _DAY)
            for timestamp in (last_seen, max_event_time)
        )
        first_day, last_day = clock.select(*days).first()
        is_due = (clock.scalar() - last_seen <= timeout) & (
            max_event_time - last_seen > timeout
        )
        return (
            self._timers.changes(range(first_day, last_day + 1))
            .filter(is_due)
            .select(ENROLMENT_KEY)
        )

    def _spells(self, intervals: DataFrame, max_event_time: Column) -> DataFrame:
        last_seen = col("last_seen")
        timeout = lit(self._silence)
        next_start = lead("first_seen").over(
            Window.partitionBy(ENROLMENT_KEY).orderBy("first_seen")
        )
        is_inactive = coalesce("returned_at", max_event_time) - last_seen > timeout
        return (
            merge_intervals(
                intervals, ENROLMENT_KEY, "first_seen", "last_seen", self._silence
            )
            .select(self._SPELL)
            .distinct()
            .withColumn("returned_at", next_start)
            .withColumns(
                {"alert_at": when(is_inactive, last_seen + timeout), "copies": lit(1)}
            )
        )
