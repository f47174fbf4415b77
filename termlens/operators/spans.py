"""Merge overlapping or nearby time intervals, for sessionization and active periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from termlens.functions.clock import time_slot


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most ``max_gap`` apart.

    Returns the merged ``start_col`` and ``end_col`` for each group and ``slot`` in which an
    interval starts, where the slot is ``time_slot(start_col, max_gap)``. Intervals that start in
    the same slot always merge, so they are pre-aggregated. The window then processes one row per
    slot: under 7,000 for a term of half-hour slots, regardless of the group's event count.
    """
    slots = intervals.groupBy(
        *keys, time_slot(col(start_col), max_gap).alias("slot")
    ).agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col))
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    prev_max_end = F.max(end_col).over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = slots.withColumn(
        "_after_break", col(start_col) - prev_max_end > lit(max_gap)
    )
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_span_ids = with_gap_flags.withColumn(
        "_span", count_if("_after_break").over(running_window)
    )
    span_window = Window.partitionBy(*keys, "_span")
    return with_span_ids.select(
        *keys,
        "slot",
        F.min(start_col).over(span_window).alias(start_col),
        F.max(end_col).over(span_window).alias(end_col)
    )
