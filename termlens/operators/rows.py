"""Small row-level helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.filter(all_not_null(*columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def sum_per_key(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures``, grouping by all other columns."""
    keys = [column for column in rows.columns if column not in measures]
    return rows.groupBy(keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def negate_counts(rows: DataFrame, count: str) -> DataFrame:
    """Negate ``count`` to produce retractions, which cancel the original rows when appended."""
    return rows.withColumn(count, -col(count))


def net_rows(rows: DataFrame, count: str) -> DataFrame:
    """Sum ``count`` over rows and their retractions, dropping those that net to zero."""
    return sum_per_key(rows, [count]).filter(col(count) != 0)
