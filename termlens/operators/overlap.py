"""Jaccard similarity between sets, from ``(item, member)`` rows such as course and student.

Two items are compared only if they share a member, so the cost scales with the output size
rather than quadratically with the number of items.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termlens.functions.numbers import zero_if_null
from termlens.operators.joins import skew_aware_join
from termlens.operators.rows import filter_not_null
from termlens.sources.workspace import materialize

# A member of more items than this is frequent ("wide" in column names), and its items are hashed
# into blocks of about this size.
BLOCK_SIZE = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def overlapping_pairs(
    df: DataFrame, item: str, member: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(item_a, item_b, shared, overlap)`` for every pair of items with a common member.

    Pairs are ordered so that ``item_a < item_b``. ``shared`` is the intersection size, and
    ``overlap`` is the Jaccard similarity: the intersection size divided by the union size.
    """
    memberships = _build_memberships(df, item, member, block_size)
    pairs = _count_shared(memberships, _compute_item_sizes(memberships))
    shared = col("shared")
    return pairs.select(
        *_PAIR_COLUMNS, shared, (shared / _union_size(shared)).alias("overlap")
    )


def build_similarity_edges(
    df: DataFrame,
    item: str,
    member: str,
    threshold: Fraction,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build ``(item_a, item_b)`` edges with the same connected components as the similarity graph.

    Two items are similar if they share a member and their Jaccard similarity is at least
    ``threshold``. A frequent member, such as a test account in every course, would pair up all its
    items, so frequent members are excluded from candidate generation and handled separately.
    """
    memberships = _build_memberships(df, item, member, block_size)
    sizes = _compute_item_sizes(memberships)
    frequent_members = memberships.filter("blocks > 1")
    candidates = _count_shared(memberships.filter("blocks = 1"), sizes)
    if frequent_members.isEmpty():
        return candidates.filter(_is_similar(col("shared"), threshold)).select(
            _PAIR_COLUMNS
        )
    frequent_edges = _link_via_frequent_members(
        frequent_members, sizes, threshold, block_size
    )
    return _verify_candidate_pairs(candidates, frequent_members, threshold).union(
        frequent_edges
    )


def _verify_candidate_pairs(
    candidates: DataFrame, frequent_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep similar pairs, counting frequent members only where they could change the result."""
    shared = col("shared")
    max_frequent_shared = least("wide_a", "wide_b")
    viable_pairs = materialize(
        candidates.filter(_is_similar(shared + max_frequent_shared, threshold))
    )
    frequent_counts = (
        viable_pairs.filter(~_is_similar(shared, threshold))
        .join(frequent_members.select(col("item").alias("item_a"), "member"), "item_a")
        .join(
            frequent_members.select(col("item").alias("item_b"), "member"),
            ["item_b", "member"],
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("wide_shared"))
    )
    joined = viable_pairs.join(frequent_counts, _PAIR_COLUMNS, "left")
    return joined.filter(
        _is_similar(shared + zero_if_null("wide_shared"), threshold)
    ).select(_PAIR_COLUMNS)


def _link_via_frequent_members(
    frequent_members: DataFrame, sizes: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Build edges for items that are similar through their shared frequent members alone.

    Items with the same size and frequent members form an equivalence class: if one is similar to
    some item, all are. Only the minimum and maximum item of each class are compared, and if they
    get an edge, the rest of the class is connected to the minimum.
    """
    candidates = skew_aware_join(frequent_members, sizes, ["item"]).filter(
        _meets_threshold(col("wide"), col("size"), threshold)
    )
    # An item with too many frequent members to collect into an array forms its own class.
    can_collect = col("wide") <= block_size
    signature_cols = ["size", "wide_members", "unlisted"]
    signatures = materialize(
        candidates.groupBy(
            "item", "size", when(~can_collect, col("item")).alias("unlisted")
        )
        .agg(
            sort_array(collect_list(when(can_collect, col("member")))).alias(
                "wide_members"
            )
        )
        .select("item", struct(signature_cols).alias("kind"))
    )
    classes = signatures.groupBy("kind").agg(
        F.min("item").alias("first"), F.max("item").alias("last")
    )
    representatives = classes.select(explode(array("first", "last")).alias("item"))
    pairs = _count_shared(
        frequent_members.join(representatives, "item", "left_semi"), sizes
    )
    edges = materialize(
        pairs.filter(_is_similar(col("shared"), threshold)).select(_PAIR_COLUMNS)
    )
    endpoints = edges.select(explode(array(_PAIR_COLUMNS)).alias("first"))
    connected_classes = classes.join(endpoints, "first", "left_semi")
    return edges.union(
        skew_aware_join(signatures, connected_classes, ["kind"]).select("first", "item")
    )


def _union_size(shared: Column) -> Column:
    return col("size_a") + col("size_b") - shared


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    decimal_type = "decimal(19,0)"
    return (
        count.cast(decimal_type) * threshold.denominator
        >= total.cast(decimal_type) * threshold.numerator
    )


def _is_similar(shared: Column, threshold: Fraction) -> Column:
    return _meets_threshold(shared, _union_size(shared), threshold)


def _build_memberships(
    df: DataFrame, item: str, member: str, block_size: int
) -> DataFrame:
    """Return distinct ``(item, member)`` rows with the number of ``blocks`` each member needs."""
    memberships = (
        filter_not_null(df, item, member)
        .select(item, member)
        .distinct()
        .toDF("item", "member")
    )
    block_counts = (
        memberships.groupBy("member")
        .agg(ceil(F.count("*") / block_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    return materialize(
        skew_aware_join(memberships, block_counts, ["member"], "left").fillna(
            {"blocks": 1}
        )
    )


def _compute_item_sizes(memberships: DataFrame) -> DataFrame:
    frequent_count = count_if(col("blocks") > 1)
    return memberships.groupBy("item").agg(
        F.count("*").alias("size"), frequent_count.alias("wide")
    )


def _count_shared(memberships: DataFrame, sizes: DataFrame) -> DataFrame:
    """Count ``shared`` members per pair and add both items' ``sizes``, suffixed ``_a`` and ``_b``.

    The self-join is salted so that each pair of a member's blocks has its own join key.
    """
    item_block = pmod(xxhash64("item"), col("blocks"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    join_keys = ["member", "block_a", "block_b"]
    # An explicit count stops Spark from coalescing partitions with small input but large output.
    spark = memberships.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )

    def build_join_side(item_alias: str, block_a: Column, block_b: Column) -> DataFrame:
        block_cols = block_a.alias("block_a"), block_b.alias("block_b")
        replicated = memberships.select(
            "member", col("item").alias(item_alias), *block_cols
        )
        return replicated.repartition(num_partitions, *join_keys)

    pairs = (
        build_join_side("item_a", item_block, all_blocks)
        .join(
            build_join_side("item_b", all_blocks, item_block).hint("merge"), join_keys
        )
        .filter(col("item_a") < col("item_b"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )
    for suffix in ("_a", "_b"):
        renamed_sizes = sizes.toDF(*(column + suffix for column in sizes.columns))
        pairs = skew_aware_join(pairs, renamed_sizes, ["item" + suffix])
    return pairs
