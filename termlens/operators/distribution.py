"""Exact ranks and quantiles of integer values, computed from histograms.

Only a group's distinct values are sorted. Event counts have low cardinality regardless of group
size: k distinct counts require about k * k / 2 events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from termlens.operators.rows import filter_not_null


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and value as ``equal``, with running ``at_most`` and ``group_size``."""
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("equal"))
    return counts.withColumns(
        {
            "at_most": F.sum("equal").over(running_window),
            "group_size": F.sum("equal").over(group_window),
        }
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's ``group_size`` and named quantiles over its non-null values.

    A quantile that falls between two values is interpolated linearly.
    """

    def value_at(index: Column) -> Column:
        return F.min(when(col("at_most") > index, col(value_col).cast("double")))

    def quantile(probability: float) -> Column:
        index = (col("group_size") - 1) * float(probability)
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return (
        histogram(filter_not_null(df, value_col), keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("group_size").alias("group_size"),
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
