"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), in pure Spark SQL.

Among the sampling rates that meet each source's token target, those closest in relative entropy to
sampling every document once are ``min(max_copies, exp(tilt * size))``, with one ``tilt`` per
source. The tilts minimise the convex dual, whose gradient is a source's expected token count minus
its target. Sources are disjoint, so the Hessian is diagonal and a Newton step for all sources is a
single aggregation over document counts by source and size. Because the tilt multiplies the size,
long documents are the first to be repeated when upsampling and dropped when downsampling.

Documents are only joined to a table with one row per source, which Spark broadcasts if its measured
size is small enough. Only a few aggregates are collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    exp,
    explode_outer,
    floor,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from termlens.errors import ConvergenceError
from termlens.llm.weighted_cuts import KEY_BITS, find_weighted_cutoffs
from termlens.operators.ordered import with_ordered_window_columns
from termlens.sources.workspace import materialize

TOLERANCE = 1e-6
_MAX_STEPS = 100


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    n_words = regexp_count(text.cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(n_words, lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin from ``cycle``.

    Sources are ordered by code point, nulls last. Ranking is range-partitioned, so even
    high-cardinality sources, such as one per website, are never shuffled into a single task.
    """
    sort_cols = ["is_unnamed", "source"]
    sources = docs.select(isnull("source").alias("is_unnamed"), "source").distinct()
    partitioned = sources.repartitionByRange(*sort_cols).withColumn(
        "range", spark_partition_id()
    )
    ranked = with_ordered_window_columns(
        materialize(partitioned), [], col("range"), sort_cols, running={"rank": lit(1)}
    )
    weight = lit([float(weight) for weight in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add per-row ``rate`` and ``copies``, and per-source ``source_size`` and ``target``.

    ``docs`` must have ``doc_id``, ``source`` and ``size`` (tokens or words), and is scanned twice.
    ``budget`` times the total size is allocated across sources according to ``weights``, a table of
    ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed. A source's sampled size is within half a document or 0.005% of its
    target.

    Null is treated as a regular source. Sources without a positive weight get a target of 0. Rows
    with a zero or null size do not count towards the target and keep one copy. The result is
    deterministic for a given input and ``seed``, and rows with the same id, source and size get the
    same number of copies. Existing columns with the output names are overwritten, and empty input
    gives empty output.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget may not be negative, and at least one copy must be allowed"
        )
    size = greatest(col("size").cast("long"), lit(0))
    draw = (shiftrightunsigned(xxhash64(lit(seed), "doc_id", size), 12) + 0.5) / 2**52
    doc_sizes = materialize(
        docs.select(_source_join_key(), size.alias("size"), draw.alias("draw"))
    )
    counts = materialize(
        doc_sizes.groupBy("group", "size").agg(count("*").alias("docs"))
    )

    tilts = _solve_tilts(
        counts, _compute_source_targets(counts, weights, budget, max_copies), max_copies
    )
    plans = tilts.join(
        _compute_rounding_thresholds(doc_sizes, tilts, max_copies), "group", "left"
    )
    # Pack the plan into "copies", which is overwritten anyway, to avoid column name collisions.
    plans = materialize(plans.select(struct("*").alias("copies")))
    plan = col("copies")

    rate = _sampling_rate(plan["tilt"], size, max_copies)
    rounds_up = (rate > floor(rate)) & (_sampling_priority(rate, draw) <= plan["cut"])
    join_condition = col("source").cast("string").eqNullSafe(plan["group"]["source"])
    output_cols = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "rate": rate,
        "copies": (floor(rate) + when(rounds_up, 1).otherwise(0)).cast("int"),
    }
    return (
        docs.drop("copies").join(plans, join_condition, "left").withColumns(output_cols)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to ``plan_mix``, using the word count of ``text`` as the size.

    Rows with null or empty text are kept once, and long texts are never truncated. No columns are
    added or overwritten, regardless of their names.
    """
    size = word_count(col("text")).alias("size")
    sized_docs = docs.select(struct("*").alias("row"), "doc_id", "source", size)
    planned = plan_mix(sized_docs, weights, budget, max_copies, seed)
    # A plain explode would make Spark infer a filter on copies, which recomputes the word count.
    is_copy = explode_outer(array_repeat(lit(True), "copies")).alias("is_copy")
    return planned.select("row", is_copy).filter("is_copy").select("row.*")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("group")


def _compute_source_targets(
    counts: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's token target by water-filling.

    The level, in tokens per unit of weight, rises until uncapped sources use the remaining budget.
    """
    sizes = counts.groupBy("group").agg(
        F.sum(col("docs") * col("size")).alias("source_size")
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.join(source_weights, "group", "left")
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))

    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        level_df = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        )
        (next_level,) = level_df.first()
        if next_level is None or next_level <= level:
            target = least(col("weight") * level, cap.cast("double"))
            return sources.select("group", "source_size", target.alias("target"))
        level = next_level


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return when(size == 0, 1.0).otherwise(
        least(exp(tilt * size), lit(float(max_copies)))
    )


def _solve_tilts(counts: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``tilt``, which is -inf for excluded sources and +inf for capped ones."""
    infinite_tilt = when(col("target") <= 0, -math.inf)
    infinite_tilt = infinite_tilt.when(
        col("target") >= col("source_size") * max_copies, math.inf
    )
    solved = [targets.withColumn("tilt", infinite_tilt).filter(col("tilt").isNotNull())]
    # Non-zero sizes are at least 1, so low undershoots the token target and high overshoots it.
    initial_state = {
        "tilt": lit(0.0),
        "low": least(log(col("target") / col("source_size")), lit(0.0)) - 1,
        "high": lit(math.log(max_copies)),
    }
    unsolved = targets.filter(infinite_tilt.isNull()).withColumns(initial_state)
    for _ in range(_MAX_STEPS):
        if unsolved.isEmpty():
            return materialize(reduce(DataFrame.union, solved))
        updated = materialize(_newton_step(counts, unsolved, max_copies))
        solved.append(updated.filter("is_solved").select(solved[0].columns))
        unsolved = updated.filter("NOT is_solved").drop("is_solved")
    raise ConvergenceError(
        f"some targets were still missed after {_MAX_STEPS} Newton steps"
    )


def _newton_step(counts: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Run one Newton step on the dual.

    The cap makes the gradient non-smooth, so steps that leave the bracket fall back to bisection.
    """
    tilt = col("tilt")
    size = col("size")
    gradient = col("gradient")
    tokens = _sampling_rate(tilt, size, max_copies) * size * col("docs")
    below_cap = tilt * size <= math.log(max_copies)
    derivatives = counts.join(sources, "group").groupBy(sources.columns)
    derivatives = derivatives.agg(
        (F.sum(tokens) - col("target")).alias("gradient"),
        F.sum(when(below_cap, tokens * size)).alias("curvature"),
    )
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, col("curvature"))
    next_tilt = when((low < newton) & (newton < high), newton).otherwise(
        (low + high) / 2
    )
    # Round to nine significant digits so that summation order does not affect reproducibility.
    next_tilt = format_string("%.8e", next_tilt).cast("double")
    is_solved = F.abs(gradient) <= TOLERANCE * col("target")
    updates = {
        "tilt": when(is_solved, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    return derivatives.withColumns(updates).select(
        *sources.columns, is_solved.alias("is_solved")
    )


def _sampling_priority(rate: Column, draw: Column) -> Column:
    """Compute the Pareto sampling priority (Rosen, 1997).

    It falls in the lower half of its range with probability equal to the rate's fractional part.
    """
    fraction = rate - floor(rate)
    down_weight = draw * (1 - fraction)
    up_weight = (1 - draw) * fraction
    return (down_weight / (down_weight + up_weight) * 2.0 ** (KEY_BITS - 1)).cast(
        "long"
    )


def _compute_rounding_thresholds(
    doc_sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Find the priority cutoffs for rounding rates up so integer copy counts meet each target."""
    rate, size = col("rate"), col("size")
    doc_rates = doc_sizes.join(tilts, "group").withColumn(
        "rate", _sampling_rate(col("tilt"), size, max_copies)
    )
    shortfall = col("target") - F.sum(floor(rate) * size)
    shortfalls = materialize(
        doc_rates.groupBy("group", "target").agg(shortfall.alias("goal"))
    )
    fractional = doc_rates.filter(rate > floor(rate))
    priorities = fractional.select("group", _sampling_priority(rate, col("draw")), size)
    return find_weighted_cutoffs(priorities.toDF("group", "key", "weight"), shortfalls)
