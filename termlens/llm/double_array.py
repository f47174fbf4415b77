"""Double-array trie (Aoe, 1989) that performs each byte transition with two array lookups."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

DEAD_END, ROOT = 0, 1
NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie where state ``s`` moves to ``t = base[s] + b`` on byte ``b`` if ``check[t] == s``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie that maps each key to its non-negative value."""
        base, check, value = {}, {}, {}
        allocator = _CellAllocator()
        queue = deque([(ROOT, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[state] = allocator.claim(list(children))
            for byte, child_keys in children.items():
                check[base[state] + byte] = state
                queue.append((base[state] + byte, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(allocator.taken), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, -1), to_dense(value, NO_VALUE))

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning ``DEAD_END`` where there is no transition."""
        next_states = self.base.take(states) + labels
        return next_states * (self.check.take(next_states) == states)


class _CellAllocator:
    """First-fit allocator for the cells that hold a state's children."""

    _FAN_OUT = 256

    def __init__(self):
        self.taken = bytearray([1] * (ROOT + 1) + [0] * 2 * self._FAN_OUT)
        # A gap that did not fit one state is skipped for later states with the same child count.
        self._resume_at: dict[int, int] = {}

    def claim(self, labels: list[int]) -> int:
        """Allocate ``base + label`` for each label and return the base. Labels must be sorted."""
        first = self.taken.index(0, max(labels[0], self._resume_at.get(len(labels), 0)))
        while any(self.taken[first - labels[0] + label] for label in labels):
            first = self.taken.index(0, first + 1)
        self._resume_at[len(labels)] = first
        base = first - labels[0]
        for label in labels:
            self.taken[base + label] = 1
        self.taken.extend(bytes(max(0, base + 3 * self._FAN_OUT - len(self.taken))))
        return base
