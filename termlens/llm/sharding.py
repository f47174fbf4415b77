"""Partition documents into shards of equal byte size and similar metadata using a k-d tree.

Each document is a point with one coordinate per metadata dimension, and each leaf is a shard. All
nodes in a level are split together, each along its widest dimension at the byte-weighted median.
Texts are read once; the tree is built from a few numbers per document and is never collected to
the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from termlens.llm.weighted_cuts import KEY_BITS, find_weighted_cutoffs
from termlens.operators.joins import skew_aware_join
from termlens.operators.ordered import with_ordered_window_columns
from termlens.sources.workspace import materialize

# A group of duplicate texts may be split only if it exceeds this fraction of a shard's bytes.
WHOLE_GROUP_SHARE = 0.25
# The high half of a key's bits holds the coordinate, and the low half holds a tiebreaker.
_QUANTIZATION_STEPS = 2 ** (KEY_BITS // 2)
_SLOT_CHUNK_BITS = 10


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return a manifest with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per row.

    Pass either ``target_bytes``, the size of a leaf, or ``shards``, the number of leaves to divide
    the total bytes between. A node with an odd number of leaves is split proportionally. A
    document's size is the UTF-8 byte length of its text plus one separator byte. ``slot`` is the
    zero-based row number within a shard, in a deterministic pseudo-random order.

    Numeric dimensions are min-max scaled, and other types are hashed so that equal values sort
    together. Null and non-finite numbers sort first. If dimensions are equally wide, the first is
    split, and ties on a coordinate are broken by a hash of the text. Duplicate texts all take their
    group's minimum point and are colocated in one shard, subject to ``WHOLE_GROUP_SHARE``.

    Null text is treated as empty. A text is never split, even if it exceeds the target size, so
    some shards may be empty. Each duplicate row gets its own slot. Other columns are ignored, and
    empty input yields an empty result.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    if not dimensions:
        raise ValueError("at least one dimension is needed")
    doc_stats = materialize(_compute_document_stats(docs, dimensions))
    values = [col("values")[axis] for axis in range(len(dimensions))]
    total_bytes, *value_ranges = doc_stats.agg(
        coalesce(F.sum("size"), lit(0)), *(array(F.min(x), F.max(x)) for x in values)
    ).first()
    shards = shards or max(1, -(-total_bytes // target_bytes))

    point = array(
        [
            _quantize_coordinate(value, *bounds)
            for value, bounds in zip(values, value_ranges)
        ]
    )
    quantized = doc_stats.withColumn("point", point).drop("values")
    points = _colocate_duplicates(quantized, WHOLE_GROUP_SHARE * total_bytes / shards)
    # Each node is identified by its first shard id and tracks its target number of leaves.
    points = points.withColumns({"shard": lit(0), "leaves": lit(shards)})
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(materialize(points), len(dimensions))
    return _with_slots(points.select("doc_id", "size", "text_crc32", "shard"))


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write each row once to a new Parquet directory at ``path``, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. The ``shard`` and ``slot``
    columns are added or overwritten; rows with the same id and text share their first slot.
    """
    join_key = struct("doc_id", "text_crc32").alias("key")
    assignments = manifest.groupBy(join_key).agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    rows = docs.drop("shard", "slot").select(
        struct("*").alias("row"), "doc_id", _checksum()
    )
    sharded_docs = skew_aware_join(
        rows.select("row", join_key), assignments, ["key"]
    ).select("row.*", "place.*")
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _checksum() -> Column:
    return crc32(_text_bytes()).alias("text_crc32")


def _compute_document_stats(
    docs: DataFrame, dimensions: Sequence[str | Column]
) -> DataFrame:
    def to_numeric(dimension: str | Column) -> Column:
        value = col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(docs.select(value).schema[0].dataType, NumericType):
            return xxhash64(value).cast("double")
        return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))

    return docs.select(
        "doc_id",
        (octet_length(_text_bytes()).cast("long") + 1).alias("size"),
        _checksum(),
        xxhash64(_text_bytes()).alias("text_hash"),
        array([to_numeric(dimension) for dimension in dimensions]).alias("values"),
    )


def _quantize_coordinate(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return lit(0).cast("long")
    return coalesce(
        1
        + floor(
            (value - min_value) / (max_value - min_value) * (_QUANTIZATION_STEPS - 2)
        ),
        lit(0),
    )


def _colocate_duplicates(points: DataFrame, max_group_bytes: float) -> DataFrame:
    """Assign duplicate texts the same point and tiebreaker (``tie``).

    In groups larger than ``max_group_bytes``, the tiebreaker is salted with ``doc_id`` so the group
    can be split across shards.
    """
    groups = points.groupBy("text_hash").agg(
        F.min("point").alias("point"), F.sum("size").alias("group_size")
    )
    salt = when(col("group_size") > max_group_bytes, col("doc_id"))
    tiebreaker = pmod(xxhash64("text_hash", salt), lit(_QUANTIZATION_STEPS)).alias(
        "tie"
    )
    joined = skew_aware_join(points.drop("point"), groups, ["text_hash"])
    return joined.select("doc_id", "size", "text_crc32", "point", tiebreaker)


def _split_nodes(points: DataFrame, dimensions: int) -> DataFrame:
    """Split every non-leaf node along its widest dimension, adding one level to the tree."""
    coordinates = [col("point")[axis] for axis in range(dimensions)]
    widths = array(
        [F.max(coordinate) - F.min(coordinate) for coordinate in coordinates]
    )
    num_left_leaves = shiftright("leaves", 1)
    nodes = points.filter("leaves > 1").groupBy("shard", "leaves")
    nodes = nodes.agg(
        (array_position(widths, array_max(widths)) - 1).alias("axis"),
        (F.sum("size") / col("leaves") * num_left_leaves).alias("goal"),
    )
    nodes = materialize(nodes.drop("leaves"))

    sort_key = col("point")[col("axis")] * _QUANTIZATION_STEPS + col("tie")
    keyed = points.join(nodes.drop("goal"), "shard", "left").withColumn("key", sort_key)
    cutoffs = find_weighted_cutoffs(
        keyed.select("shard", "key", "size").toDF("group", "key", "weight"),
        nodes.withColumnRenamed("shard", "group"),
    )
    is_left = col("key") <= col("cut")
    is_right = col("key") > col("cut")
    child_columns = {
        "shard": col("shard") + when(is_right, num_left_leaves).otherwise(0),
        "leaves": when(is_left, num_left_leaves).otherwise(
            col("leaves") - num_left_leaves
        ),
    }
    reassigned = keyed.join(cutoffs.toDF("shard", "cut"), "shard", "left").withColumns(
        child_columns
    )
    return reassigned.select(points.columns)


def _with_slots(df: DataFrame) -> DataFrame:
    """Add ``slot``, numbering each shard's rows in chunks so that no task sorts a whole shard."""
    keyed = df.withColumn("draw", xxhash64("doc_id", "text_crc32"))
    chunk = shiftright("draw", 64 - _SLOT_CHUNK_BITS)
    numbered = with_ordered_window_columns(
        keyed, ["shard"], chunk, ["draw", "doc_id"], running={"slot": lit(1)}
    )
    return numbered.select(*df.columns, (col("slot") - 1).alias("slot"))
