"""Reports computed from event-level portal data rather than from the weekly log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lead, lit, when

from termlens.functions.clock import MICROSECOND, time_slot, count_whole_units
from termlens.functions.numbers import sum_or_zero
from termlens.operators.events import (
    filter_course_events,
    deduplicate_events,
    filter_student_events,
    with_week,
)
from termlens.operators.joins import skew_aware_join
from termlens.operators.rows import filter_not_null
from termlens.schema import ENROLMENT_KEY, LOG_KEY, MEAN_COLUMN_BY_COUNTER

# Funnel stages in order, each mapped to its qualifying event.
FUNNEL_STAGE_EVENTS = {
    "opened_course": "course_viewed",
    "opened_module": "a_course_module_viewed",
    "opened_quiz": "q_attempt_viewed",
    "submitted": "a_submission_status_viewed",
}


def compute_running_means(weekly_counts: DataFrame) -> DataFrame:
    """Compute each counter's running mean per enrolment, given one row per week.

    Missing weeks do not lower the mean. Each window partition holds at most one year of weeks.
    """
    enrolment_window = Window.partitionBy(ENROLMENT_KEY).orderBy("num_week")
    cumulative_window = enrolment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_means = (
        avg(counter).over(cumulative_window).alias(mean)
        for counter, mean in MEAN_COLUMN_BY_COUNTER.items()
    )
    return weekly_counts.select(*LOG_KEY, *running_means)


def estimate_time_on_course(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Estimate the seconds that a student spends in a course per week.

    An event lasts until the student's next event in any course; gaps over ``max_gap`` are not
    counted. The window is partitioned into time slots of at least an hour, so even a bot account is
    spread over many tasks. Each slot also gets the next slot's first timestamp, which marks the end
    of its last event.
    """
    events = filter_student_events(events)
    event_time = col("occurred_at")
    slot = time_slot(event_time, max(max_gap, timedelta(hours=1)))
    slot_events = deduplicate_events(events, *ENROLMENT_KEY, "occurred_at").withColumn(
        "slot", slot
    )
    previous_slot = (slot - 1).alias("slot")
    boundary_rows = events.groupBy("userid", previous_slot).agg(
        F.min(event_time).alias("occurred_at")
    )
    slot_window = Window.partitionBy("userid", "slot").orderBy(event_time, "event_id")
    events_with_gaps = slot_events.unionByName(
        boundary_rows, allowMissingColumns=True
    ).withColumn("gap", lead(event_time).over(slot_window) - event_time)
    duration_micros = when(
        col("gap") <= lit(max_gap), count_whole_units(col("gap"), MICROSECOND)
    )
    return (
        with_week(filter_not_null(events_with_gaps, "courseid"))
        .groupBy(LOG_KEY)
        .agg(
            count("*").alias("events"),
            (sum_or_zero(duration_micros) / 1e6).alias("seconds"),
        )
    )


def course_funnel(events: DataFrame) -> DataFrame:
    """Count the students per course who reach each stage of ``FUNNEL_STAGE_EVENTS``.

    Each stage must occur strictly after the previous one. Only the earliest timestamps matter, so
    events do not need to be deduplicated, sorted or collected per student.
    """
    events = filter_course_events(events)
    event_time = col("occurred_at")
    event_name = col("event_name")
    first_stage, *later_stages = FUNNEL_STAGE_EVENTS
    first_stage_time = F.min(
        when(event_name == FUNNEL_STAGE_EVENTS[first_stage], event_time)
    )
    stage_times = events.groupBy(ENROLMENT_KEY).agg(
        first_stage_time.alias("reached_at")
    )
    funnel = stage_times.groupBy("courseid").agg(
        count("*").alias("students"), count("reached_at").alias(first_stage)
    )
    for stage in later_stages:
        stage_events = events.filter(event_name == FUNNEL_STAGE_EVENTS[stage]).select(
            *ENROLMENT_KEY, "occurred_at"
        )
        stage_times = (
            skew_aware_join(stage_events, stage_times, ENROLMENT_KEY)
            .filter(event_time > col("reached_at"))
            .groupBy(ENROLMENT_KEY)
            .agg(F.min(event_time).alias("reached_at"))
        )
        stage_counts = stage_times.groupBy("courseid").agg(
            count("reached_at").alias(stage)
        )
        funnel = funnel.join(stage_counts, "courseid", "left")
    return funnel.fillna(0, later_stages)
