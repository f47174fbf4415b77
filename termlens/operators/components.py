"""Connected components, by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve
with each step and the number of edges never grows. A node's neighbours are aggregated with
``min`` and never collected, so a high-degree node costs no more than any other node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from termlens.errors import ConvergenceError
from termlens.operators.joins import skew_aware_join
from termlens.sources.workspace import materialize


def connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, max_steps: int = 64
) -> DataFrame:
    """Add ``group_id``, the smallest key in each node's component, and ``group_size``.

    ``edges`` is undirected and has two key columns. An isolated node is a component of size 1.
    """
    roots = find_component_roots(edges, max_steps).toDF(key, "group_id")
    sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    labelled = nodes.join(roots, key, "left").withColumn(
        "group_id", coalesce("group_id", key)
    )
    with_sizes = skew_aware_join(labelled, sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select(*nodes.columns, "group_id", "group_size")


def find_component_roots(edges: DataFrame, max_steps: int = 64) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, its component's smallest key."""
    src, dst = edges.columns
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return _contract_to_stars(
        oriented.filter("high != low").distinct(), max_steps
    ).toDF("node", "root")


def _contract_to_stars(edges: DataFrame, max_steps: int) -> DataFrame:
    """Rewire ``(high, low)`` edges until each points directly to its component's smallest node."""
    for _ in range(max_steps):
        edges = materialize(edges)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))
    raise ConvergenceError(f"the groups were still merging after {max_steps} steps")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum of the ``endpoint`` node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    joined = skew_aware_join(edges, min_neighbours, [endpoint], "left")
    return joined.withColumn("lowest", coalesce("lowest", endpoint))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low").select("high", col("lowest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    rewired = _with_min_neighbour(edges, "high").select(
        new_high.alias("high"), col("lowest").alias("low")
    )
    return rewired.distinct()
