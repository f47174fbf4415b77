"""Lag, lead and running totals over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, max_by, min_by, struct, when

from termlens.operators.rows import filter_not_null


def with_ordered_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add columns that depend on the order of a group's rows.

    Each mapping names new columns: a value from the ``previous`` or the ``following`` row, or the
    ``running`` total of a non-null value up to and including the row.

    A window over ``keys`` would sort a whole group in one task. Here a group is cut by ``chunk``,
    such as the hour, and ordered by ``chunk`` and then ``order``. Windows run within chunks, and
    only one summary row per chunk meets the group's other chunks to pass values across the cuts.
    Keys and chunk must not be null, and ``order`` must be unique within a chunk.
    """
    chunk_keys = [*keys, "_chunk"]
    within = Window.partitionBy(chunk_keys).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy("_chunk")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    position = struct(*order)

    local, summary, carried, final = {}, [], [], {}
    for columns, shift, edge in ((previous, lag, max_by), (following, lead, min_by)):
        for name, value in (columns or {}).items():
            carry = f"_carried_{name}"
            # The struct tells a neighbour whose value is null from no neighbour at all.
            local[name] = shift(struct(value.alias("value"))).over(within)
            summary.append(edge(value, position).alias(name))
            carried.append(shift(name).over(across).alias(carry))
            final[name] = when(isnull(name), col(carry)).otherwise(col(f"{name}.value"))
    for name, value in (running or {}).items():
        carry = f"_carried_{name}"
        local[name] = F.sum(value).over(within.rowsBetween(*so_far))
        summary.append(F.sum(value).alias(name))
        carried.append(
            (F.sum(name).over(across.rowsBetween(*so_far)) - col(name)).alias(carry)
        )
        final[name] = col(name) + col(carry)

    # The join would infer this filter for only one of its sides, which could then share no work.
    chunked = filter_not_null(rows.withColumn("_chunk", chunk), *chunk_keys)
    between_chunks = (
        chunked.groupBy(chunk_keys).agg(*summary).select(*chunk_keys, *carried)
    )
    joined = chunked.withColumns(local).join(between_chunks, chunk_keys)
    return joined.withColumns(final).select(*rows.columns, *final)
