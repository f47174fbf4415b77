"""Aggregate raw portal events into the log's weekly counters."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, weekofyear, when

from termlens.functions.clock import week_end
from termlens.operators.rows import filter_not_null
from termlens.schema import EVENT_NAME_BY_COUNTER, ENROLMENT_KEY, LOG_KEY

# How long after the end of a week its late-arriving events are still accepted.
WEEK_GRACE_PERIOD = timedelta(hours=72)


def filter_course_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null course, student and event time."""
    return filter_not_null(events, *ENROLMENT_KEY, "occurred_at")


def filter_student_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null student and event time, with or without a course."""
    return filter_not_null(events, "userid", "occurred_at")


def with_week(events: DataFrame, time_col: str = "occurred_at") -> DataFrame:
    """Add ``num_week``, the ISO week number. As in the log, years are not distinguished."""
    return events.withColumn("num_week", weekofyear(time_col))


def is_late_event(grace_period: timedelta) -> Column:
    """Return whether an event was received at least ``grace_period`` after the end of its week."""
    return col("received_at") >= week_end(col("occurred_at")) + lit(grace_period)


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns``, dropping duplicate deliveries.

    A redelivered event is an exact duplicate, so ``distinct`` on the selected columns is enough.
    """
    return events.select("event_id", *columns).distinct()


def with_kind(events: DataFrame) -> DataFrame:
    """Encode ``event_name`` as ``kind``, its ``EVENT_NAME_BY_COUNTER`` index, to shrink shuffles."""
    indexed_names = enumerate(EVENT_NAME_BY_COUNTER.values())
    kind = coalesce(
        *(when(col("event_name") == name, index) for index, name in indexed_names)
    )
    return events.withColumn("kind", kind).drop("event_name")


def count_by_week(unique_events: DataFrame) -> DataFrame:
    """Compute the five counters per enrolment and week from deduplicated events with ``kind``."""
    kind = col("kind")
    return unique_events.groupBy(LOG_KEY).agg(
        count("*").alias("s_all"),
        *(
            count_if(kind == index).alias(counter)
            for index, counter in enumerate(EVENT_NAME_BY_COUNTER)
        ),
    )


def weekly_counters(events: DataFrame) -> DataFrame:
    """Deduplicate raw events and compute the five counters per enrolment and week with events."""
    return count_by_week(
        deduplicate_events(
            with_kind(with_week(filter_course_events(events))), *LOG_KEY, "kind"
        )
    )
