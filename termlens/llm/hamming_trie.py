"""Task-local Hamming distance self-join of 64-bit fingerprints, using binary tries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PAIR_BATCH_SIZE = 1 << 16


class _Forest(NamedTuple):
    """Path-compressed tries, stored leaves first. ``mask`` selects the valid bits of ``path``."""

    path: np.ndarray
    mask: np.ndarray
    left: np.ndarray
    right: np.ndarray
    forks: np.ndarray


def link_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting near-duplicates, given rows sorted by ``trie`` and ``fingerprint``.

    Matching pairs are merged with union-find, so there is at most one edge per row.
    """
    rows = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [rows, [batch["trie"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_trie_start = rows[0].searchsorted(rows[0, -1])
        yield _build_edges(*rows[:, :last_trie_start], max_distance)
        rows = rows[:, last_trie_start:]
    yield _build_edges(*rows, max_distance)


def _build_edges(
    tries: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    root = np.arange(len(fingerprints))
    for first, second in find_close_pairs(tries, fingerprints, max_distance):
        root = _union_sets(root, first, second)
    linked = root != np.arange(len(root))
    return pa.record_batch(
        {"first": fingerprints[linked], "second": fingerprints[root[linked]]}
    )


def find_close_pairs(
    tries: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of all pairs in the same trie that differ in at most ``max_distance`` bits.

    Two leaves diverge at exactly one branch node, so traversal starts from the two children of
    every branch node. A node pair is pruned, along with its subtrees, if its prefixes already
    exceed the distance. Otherwise, the node closer to the root is expanded into its children.
    """
    forest = _build_forest(tries, fingerprints.view(np.uint64))
    stack = [(forest.left[forest.forks], forest.right[forest.forks])]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIR_BATCH_SIZE:
            stack.extend(zip(np.array_split(left, 2), np.array_split(right, 2)))
            continue
        diff = (
            (forest.path[left] ^ forest.path[right])
            & forest.mask[left]
            & forest.mask[right]
        )
        within_distance = np.bitwise_count(diff) <= max_distance
        left = left[within_distance]
        right = right[within_distance]

        swap = forest.mask[left] > forest.mask[right]
        shallower = np.where(swap, right, left)
        deeper = np.where(swap, left, right)
        is_leaf_pair = shallower < len(fingerprints)
        yield shallower[is_leaf_pair], deeper[is_leaf_pair]
        shallower = shallower[~is_leaf_pair]
        deeper = deeper[~is_leaf_pair]
        if len(shallower):
            children = np.concatenate([forest.left[shallower], forest.right[shallower]])
            stack.append((children, np.tile(deeper, 2)))


def _build_forest(tries: np.ndarray, leaves: np.ndarray) -> _Forest:
    """Build the tries bottom-up, merging adjacent subtrees at their highest differing bit.

    Node ``len(leaves) + i`` is the branch node between leaves ``i`` and ``i + 1``.
    """
    n_leaves = len(leaves)
    mask = np.full(2 * n_leaves, ~np.uint64(0))
    left, right = np.zeros((2, 2 * n_leaves), np.int64)
    first_leaf, last_leaf = np.tile(np.arange(n_leaves), (2, 2))
    node_by_start, node_by_end = np.tile(np.arange(n_leaves), (2, 1))
    diff = (leaves[:-1] ^ leaves[1:]) * (tries[:-1] == tries[1:])
    for bit in range(64):
        splits = np.flatnonzero(diff >> bit == 1)
        forks = n_leaves + splits
        left[forks], right[forks] = node_by_end[splits], node_by_start[splits + 1]
        first_leaf[forks], last_leaf[forks] = (
            first_leaf[left[forks]],
            last_leaf[right[forks]],
        )
        node_by_start[first_leaf[forks]] = node_by_end[last_leaf[forks]] = forks
        mask[forks] = 2**64 - 2 ** (bit + 1)
    return _Forest(
        np.tile(leaves, 2), mask, left, right, n_leaves + np.flatnonzero(diff)
    )


def _union_sets(root: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Union each pair's sets. ``root`` maps each element directly to its set's smallest member."""
    while (disjoint := root[first] != root[second]).any():
        first = root[first[disjoint]]
        second = root[second[disjoint]]
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root
