"""Approximate aggregations using sketches whose size is independent of the row count."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from termlens.operators.events import with_week
from termlens.operators.logs import filter_known_departments, with_department_key
from termlens.operators.rows import filter_not_null

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
STUDENT_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_student_sketches(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active students for each department and week."""
    active_logs = filter_not_null(logs, "userid", "num_week").filter(col("s_all") > 0)
    sketches = (
        with_department_key(active_logs)
        .groupBy("id", "num_week")
        .agg(hll_sketch_agg("userid", STUDENT_SKETCH_BITS).alias("sketch"))
    )
    return filter_known_departments(sketches, departments)


def active_students(sketches: DataFrame) -> DataFrame:
    """Estimate each department's weekly and cumulative distinct active students from sketches."""
    week_window = Window.partitionBy("id").orderBy("num_week")
    running_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "id",
        "num_week",
        hll_sketch_estimate("sketch").alias("active_students"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "students_so_far"
        ),
    )


def active_students_between(
    sketches: DataFrame, first_week: int, last_week: int
) -> DataFrame:
    """Estimate each department's distinct active students over a range of weeks from sketches."""
    return (
        sketches.filter(col("num_week").between(first_week, last_week))
        .groupBy("id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_students"))
    )


def activity_quantiles(logs: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate weekly ``QUANTILES`` of events per row, as observed values within ``rank_error``."""
    estimates = percentile_approx(
        "s_all", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    weekly = (
        filter_not_null(logs, "s_all")
        .groupBy("num_week")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return weekly.select("num_week", "value_count", *quantile_cols)


def busiest_courses(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find courses with at least ``min_share`` of a week's received rows, including duplicates.

    There are no false negatives, no course with under half that share is returned, and the
    estimation error is well below a quarter of it. Only one frequent-items sketch per week is
    shuffled, regardless of the number of courses.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)
    top_courses = call_function(
        "approx_top_k", col("courseid"), lit(top_k), lit(max_tracked)
    )
    return (
        with_week(filter_not_null(events, "courseid"), "received_at")
        .groupBy("num_week")
        .agg(top_courses.alias("frequent"), count("*").alias("week_rows"))
        .select(
            "num_week",
            inline("frequent").alias("courseid", "estimated_rows"),
            "week_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("week_rows"))
    )
