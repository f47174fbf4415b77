"""Top-N selection, overall or per group. Each task prunes its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    row_number,
    struct,
)


def _ranking_order(measure: str, tie_breaker: str) -> list[Column]:
    return [desc_nulls_last(measure), asc_nulls_last(tie_breaker)]


def top_n(df: DataFrame, measure: str, tie_breaker: str, count: int = 1) -> DataFrame:
    """Return the ``count`` rows with the highest ``measure``.

    Null measures rank last, and ties are broken by ascending ``tie_breaker``.
    """
    return df.orderBy(_ranking_order(measure, tie_breaker)).limit(count)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, tie_breaker: str, count: int
) -> DataFrame:
    """Return the ``top_n`` rows of each group, with their 1-based rank in ``place``."""
    rank_window = Window.partitionBy(*keys).orderBy(
        _ranking_order(measure, tie_breaker)
    )
    return df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= count
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest whole row for each key by the ``order`` columns, preserving its nulls."""
    other_cols = [column for column in df.columns if column not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(df.columns)
