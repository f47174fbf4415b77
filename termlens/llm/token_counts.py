"""Exact unigram token counts by dynamic programming over a trie, without materializing tokens.

Each task inserts the distinct pre-tokens of its texts into a trie. The best segmentation of a
prefix does not depend on what follows it, so each node is scored once for all pre-tokens sharing
it. A pre-token's terminal node then holds its count, and a document's count is a sum of lookups.

The tries are task-local. A corpus-wide trie would share slightly more prefixes, but would require
shuffling every word of every document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termlens.llm.batches import (
    lengths_to_offsets,
    slices,
    to_bytes,
    with_batch_columns,
)
from termlens.llm.unigram import (
    LATTICE_BYTES,
    SCORE_UNIT,
    TEXT_BYTES,
    PrefixTrie,
    Vocabulary,
    pre_tokenize,
    viterbi,
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_score`` for the full, untruncated ``text``.

    The values match the segmentation from ``pieces.encode`` exactly, including tie-breaking. Null
    and empty texts get zeros. All rows are preserved, including duplicates, and empty input gives
    empty output. Other columns may be null and pass through, but are replaced on a name collision.
    """
    return with_batch_columns(
        docs,
        col("text").cast("string"),
        "n_pre_tokens long, n_tokens long, log_score double",
        lambda texts: count_batch_tokens(vocabulary, texts),
        TEXT_BYTES,
    )


def count_batch_tokens(vocabulary: Vocabulary, texts: pa.Array) -> list[np.ndarray]:
    """Return the pre-token count, token count and log score of each text."""
    distinct, indices, offsets = pre_tokenize(vocabulary, texts)
    remaining = pc.sort_indices(distinct).to_numpy()
    counts, scores = np.zeros((2, len(distinct)), np.int64)
    for chunk in slices(distinct.take(remaining), LATTICE_BYTES):
        chunk_indices = remaining[: len(chunk)]
        remaining = remaining[len(chunk) :]
        trie, terminals = build_trie(chunk)
        paths = viterbi(vocabulary, trie)
        counts[chunk_indices] = _compute_path_lengths(paths.before)[terminals]
        scores[chunk_indices] = paths.score[terminals]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values.take(indices))[offsets])

    return [np.diff(offsets), sum_per_text(counts), sum_per_text(scores) * SCORE_UNIT]


def build_trie(words: pa.Array) -> tuple[PrefixTrie, np.ndarray]:
    """Return a trie of sorted, distinct, non-empty byte strings, and each string's terminal node.

    Each word adds one node per byte after its common prefix with the previous word.
    """
    data, offsets = to_bytes(words)
    sizes = np.diff(offsets)
    byte_idx = np.arange(len(data))
    word_idx = np.repeat(np.arange(len(words)), sizes)
    depth = byte_idx - offsets[word_idx] + 1
    prev_size = np.insert(sizes, 0, 0)[word_idx]
    cum_mismatches = lengths_to_offsets(
        (depth > prev_size) | (data != data[byte_idx - prev_size])
    )
    new_node_positions = np.flatnonzero(
        cum_mismatches[1:] > cum_mismatches[offsets[word_idx]]
    )

    # Nodes are numbered in level order, so a node's parent is the last node on the previous level
    # that belongs to the same or an earlier word.
    key = depth * len(words) + word_idx
    node_keys = np.insert(np.sort(key[new_node_positions]), 0, 0)
    parent = np.maximum(node_keys.searchsorted(node_keys - len(words), "right") - 1, 0)
    node_depth, node_word_idx = np.divmod(node_keys, len(words))
    label = data[offsets[node_word_idx] + node_depth - 1]
    return PrefixTrie(parent, label, node_depth), node_keys.searchsorted(
        key[offsets[1:] - 1]
    )


def _compute_path_lengths(backpointers: np.ndarray) -> np.ndarray:
    """Count the steps from each node back to the root using pointer jumping."""
    steps = np.minimum(np.arange(len(backpointers)), 1)
    while backpointers.any():
        steps = steps + steps[backpointers]
        backpointers = backpointers[backpointers]
    return steps
