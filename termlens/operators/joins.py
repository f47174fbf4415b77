"""Join rows to per-key aggregates without sending a skewed key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64


def skew_aware_join(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` with one row per key, letting Spark split skewed partitions.

    Adaptive query execution broadcasts the summary if its runtime size allows, and otherwise splits
    a skewed partition across several tasks. Splitting requires both sides to read directly from a
    shuffle that nothing else depends on, but an aggregate on the same keys, before or after the
    join, would share its shuffle. Also joining on the keys' hash forces a dedicated shuffle.

    The result has the columns of ``df.join(summary, keys, how)``.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    left = df.select(*keys, df.drop(*keys)["*"])
    same_keys = [col(key) == col(alias) for key, alias in aliases.items()]
    # Storing the hash in a column would add eight incompressible bytes to every shuffled row.
    same_hash = xxhash64(*keys) == xxhash64(*aliases.values())
    joined = left.join(
        summary.withColumnsRenamed(aliases), [*same_keys, same_hash], how
    )
    if how.lower().startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())
