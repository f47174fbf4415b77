"""Weighted quantiles of many groups at once, without sorting or shuffling their rows."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lead, lit, when

from termlens.sources.workspace import materialize

KEY_BITS = 62
PRECISION = 1e-4
_BINS = 256


def find_weighted_cutoffs(
    points: DataFrame, targets: DataFrame, precision: float = PRECISION
) -> DataFrame:
    """Find each group's cutoff key, ``cut``, whose cumulative weight is closest to its ``goal``.

    ``points`` has ``group``, a ``key`` of ``KEY_BITS`` bits and a positive ``weight``, and is read
    several times. ``targets`` has ``group`` and ``goal``; groups without points are omitted.

    Each pass builds a 256-bin weighted histogram and narrows the search to the bin containing the
    target. It stops at a single key, or at a bin weighing at most ``precision`` times the target,
    so there are at most eight passes. Regardless of group size, only its bins go to a single task.
    """
    target_weight = greatest(col("goal").cast("double"), lit(0.0))
    search_ranges = targets.select(
        "group",
        target_weight.alias("goal"),
        (target_weight * precision).alias("slack"),
        lit(0).cast("long").alias("low"),
        lit(2**KEY_BITS - 1).alias("high"),
    )
    is_converged = (col("low") == col("high")) | (col("weight") <= col("slack"))
    cutoff = when(2 * col("goal") > col("weight"), col("high")).otherwise(
        col("low") - 1
    )
    cutoffs = []
    while True:
        narrowed = materialize(_narrow_search_ranges(points, search_ranges))
        cutoffs.append(
            narrowed.filter(is_converged).select("group", cutoff.alias("cut"))
        )
        search_ranges = narrowed.filter(~is_converged).drop("weight")
        if search_ranges.isEmpty():
            return reduce(DataFrame.union, cutoffs)


def _narrow_search_ranges(points: DataFrame, search_ranges: DataFrame) -> DataFrame:
    """Return the bin containing each group's target, with the target weight remaining for it."""
    in_range = points.join(search_ranges, "group").filter("key BETWEEN low AND high")
    bin_number = expr(f"(key - low) DIV ((high - low) DIV {_BINS} + 1)")
    bins = in_range.groupBy("group", "goal", "slack", bin_number).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("weight").alias("weight"),
    )
    bin_window = Window.partitionBy("group").orderBy("low")
    remaining = col("goal") - (F.sum("weight").over(bin_window) - col("weight"))
    is_last = lead("low").over(bin_window).isNull()
    candidate_bins = bins.select(
        "group",
        remaining.alias("goal"),
        "slack",
        "low",
        "high",
        "weight",
        is_last.alias("is_last"),
    )
    return candidate_bins.filter("goal >= 0 AND (goal < weight OR is_last)").drop(
        "is_last"
    )
