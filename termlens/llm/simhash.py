"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join of binary tries.

Texts are read once; matching then shuffles only distinct fingerprints. If there are too many for
one trie, they are partitioned into several so that every similar pair still shares a trie: two
fingerprints that differ in at most ``d`` bits agree on at least one of any ``d + 1`` disjoint sets
of bits. A trie that is still too large, such as for a text with millions of variants, is
partitioned again, so the size limit never causes a missed match.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from termlens.llm.batches import with_batch_columns
from termlens.llm.hamming_trie import link_batches
from termlens.operators.components import find_component_roots
from termlens.operators.joins import skew_aware_join
from termlens.sources.workspace import materialize

HASH_SEED = 42
TRIE_LEAVES = 2048
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_trie_leaves: int = TRIE_LEAVES,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. ``max_trie_leaves``
    bounds the work done per trie and does not affect the result.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    are preserved. ``component_id`` is null only if every ``doc_id`` in the component is null. Other
    columns are ignored, and empty input yields an empty result.
    """
    doc_groups = _assign_groups(docs, shingle_words, max_distance, max_trie_leaves)
    component_ids = doc_groups.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return skew_aware_join(doc_groups, component_ids, ["group"]).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_trie_leaves: int = TRIE_LEAVES,
) -> DataFrame:
    """Deduplicate to one row per ``simhash_groups`` group, leaving its columns unchanged.

    The canonical row is the one with the smallest ``doc_id``, nulls last. Ties are broken by a
    content hash, and only one copy of an exact duplicate is kept.

    Texts are shuffled once for a shuffle hash join, whose build side holds a few bytes for each row
    to drop in the partition. They are sorted only if a canonical row has exact duplicates.
    """
    key_names = ["has_no_id", "id", "text_hash"]
    key_exprs = [isnull("doc_id"), coalesce("doc_id", lit(0)), col("text_hash")]
    key_columns = [expr.alias(name) for expr, name in zip(key_exprs, key_names)]
    doc_groups = _assign_groups(
        docs, shingle_words, max_distance, max_trie_leaves
    ).select("group", *key_columns)
    canonical_key = F.min(struct(key_names)).alias("first")
    group_size = count("*").alias("members")
    duplicate_groups = (
        doc_groups.groupBy("group").agg(canonical_key, group_size).filter("members > 1")
    )
    is_canonical = (struct(key_names) == col("first")).alias("stays")
    key_counts = (
        skew_aware_join(doc_groups, duplicate_groups, ["group"])
        .groupBy(*key_names, is_canonical)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )

    keyed_docs = docs.select(struct("*").alias("row"), "doc_id", _text_hash())
    keyed_docs = keyed_docs.select("row", *key_columns)
    if not duplicate_keys.filter("stays").isEmpty():
        # Deduplicate first to shrink hot keys before the shuffle, which the join then reuses.
        dedup_window = Window.partitionBy(key_names).orderBy(
            xxhash64(col("row").cast("string"))
        )
        keyed_docs = keyed_docs.withColumn(
            "number", row_number().over(dedup_window)
        ).filter("number = 1")
    flagged_docs = keyed_docs.join(
        duplicate_keys.hint("shuffle_hash"), key_names, "left"
    )
    return flagged_docs.filter("stays IS NOT FALSE").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_trie_leaves: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and near-duplicate ``group``."""
    if shingle_words < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 15 bits"
        )

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text or b"", shingle_words) for text in texts.to_pylist()]]

    texts = docs.select("doc_id", "text", _text_hash())
    hashed = with_batch_columns(
        texts, col("text").cast("binary"), "fingerprint long", compute_fingerprints
    )
    doc_fingerprints = materialize(hashed.drop("text"))

    tries = _partition_into_tries(
        doc_fingerprints.select("fingerprint").distinct(), max_distance, max_trie_leaves
    )
    sorted_tries = tries.repartition("trie").sortWithinPartitions("trie", "fingerprint")
    edges = sorted_tries.mapInArrow(
        partial(link_batches, max_distance), "first long, second long"
    )
    roots = find_component_roots(edges).toDF("fingerprint", "group")
    doc_groups = doc_fingerprints.join(roots, "fingerprint", "left")
    return doc_groups.withColumn("group", coalesce("group", "fingerprint"))


def _partition_into_tries(
    fingerprints: DataFrame, max_distance: int, max_trie_leaves: int
) -> DataFrame:
    """Assign fingerprints to tries of bounded size, returning ``trie`` and ``fingerprint``.

    Any two fingerprints within ``max_distance`` of each other share at least one trie.
    """
    # A trie above this size has enough varying bits to give every band mask at least one.
    max_size = max(max_trie_leaves, 2**max_distance)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    band_masks = _split_mask(col("varying"), max_distance + 1).alias("shares")
    child_trie_id = xxhash64(
        "trie", "share", col("fingerprint").bitwiseAND(col("share"))
    )

    leaves = fingerprints.select(lit(0).cast("long").alias("trie"), "fingerprint")
    completed = []
    while True:
        leaves = materialize(leaves)
        trie_stats = leaves.groupBy("trie").agg(
            count("*").alias("leaves"), varying_bits
        )
        oversized_tries = materialize(
            trie_stats.filter(col("leaves") > max_size).select("trie", band_masks)
        )
        if oversized_tries.isEmpty():
            return reduce(DataFrame.union, completed, leaves)
        completed.append(leaves.join(oversized_tries, "trie", "left_anti"))
        replicated = leaves.join(oversized_tries, "trie").withColumn(
            "share", explode("shares")
        )
        leaves = replicated.select(child_trie_id.alias("trie"), "fingerprint")


def _split_mask(mask: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_bands`` disjoint masks."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_band_mask(band_index: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band_index)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_bands - 1)), build_band_mask)
