"""Partition a vector index into pages with p-stable LSH, and route queries to candidate pages.

There are a few hash buckets per page. Buckets are ordered by key and split into equal-sized pages,
so small buckets share a page and a skewed bucket spans many. A query probes its own bucket and the
most likely perturbed ones, and the probes are joined to the bucket directory on the cluster.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    explode_outer,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from termlens.llm.vector_pages import (
    Vectors,
    as_matrix,
    lift_queries,
    lift_rows,
    score_to_radius,
)
from termlens.operators.ordered import with_ordered_window_columns
from termlens.sources.workspace import materialize

# Slot numbers are taken modulo this value, so a bucket key uses two bits per hash.
_SLOTS = 4
_MAX_HASHES = 31
# Slot width as a multiple of the rows' standard deviation; each hash roughly halves the rows.
_SLOT_WIDTH = 2.5
# Distance cap, in slots. At this distance or beyond, a row is about equally likely in any slot.
_MAX_DISTANCE = 2.0
# A query that needs more probes per page than this falls back to scanning all pages.
_PROBES_PER_PAGE = 8


@dataclass(frozen=True)
class BucketHash:
    """LSH that projects lifted vectors on Gaussian ``directions`` and bins into shifted slots."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    max_norm: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, hashes: int, seed: int
    ) -> "BucketHash":
        """Generate random hash functions. Only the slot width is estimated from the sample."""
        points = lift_rows(sample, max_norm)
        stddev = np.sqrt(points.var(axis=0).sum()) if len(points) else 0.0
        width = _SLOT_WIDTH * (stddev if stddev > 1e-6 else 1.0)
        rng = np.random.default_rng([seed, hashes])
        directions = rng.standard_normal((points.shape[1], hashes))
        return cls(directions, rng.random(hashes), width, max_norm)

    def row_buckets(self, vectors: pa.Array) -> pa.Array:
        """Return the bucket key of each indexed vector."""
        projections = self._places(lift_rows(self._matrix(vectors), self.max_norm))
        return pa.array(self._key_parts(projections).sum(axis=1))

    def first_probes(self, vectors: pa.Array) -> pa.Array:
        """Return the initial buckets to probe for each query.

        These are the query's own bucket and those reached by crossing any subset of the closest
        third of its slot boundaries.
        """
        projections = self._places(lift_queries(self._matrix(vectors))[0])
        boundary_offsets = np.rint(projections) - projections
        num_perturbed = len(self.shifts) // 3
        base_parts = self._key_parts(projections)
        adjacent_parts = self._key_parts(projections + np.sign(boundary_offsets))
        nearest = np.argsort(np.abs(boundary_offsets), axis=1)[:, :num_perturbed]
        subsets = np.arange(2**num_perturbed) >> np.arange(num_perturbed)[:, None] & 1
        keys = (
            base_parts.sum(axis=1)[:, None]
            + np.take_along_axis(adjacent_parts - base_parts, nearest, 1) @ subsets
        )
        return pa.array(keys.tolist(), pa.list_(pa.int64()))

    def probes(
        self, risk: float, max_probes: int, vectors: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        """Return the buckets to probe for each query, most likely first.

        A row with the query's minimum score is missed with probability at most ``risk``. Null
        means all buckets: the query has no minimum score or needs more than ``max_probes``.
        """
        points, norms = lift_queries(self._matrix(vectors))
        probes = []
        for projections, norm, min_score in zip(
            self._places(points), norms, min_scores.to_pylist()
        ):
            stddev = score_to_radius(min_score, norm * self.max_norm) / self.width
            slot_probs = _slot_probabilities(
                projections, np.clip(stddev, 1e-6, _MAX_DISTANCE)
            )
            probes.append(
                _select_probe_buckets(slot_probs, risk, max_probes)
                if min_score > -np.inf
                else None
            )
        return pa.array(probes, pa.list_(pa.int64()))

    def _matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, len(self.directions) - 1)

    def _places(self, points: np.ndarray) -> np.ndarray:
        return points @ self.directions / self.width + self.shifts

    def _key_parts(self, projections: np.ndarray) -> np.ndarray:
        slots = np.floor(projections).astype(np.int64) % _SLOTS
        return slots * _SLOTS ** np.arange(len(self.shifts))[::-1]


class PageRouter:
    """Builds an ``index`` with about ``page_rows`` rows per ``page`` and routes queries to it."""

    def __init__(
        self,
        index_vectors: Vectors,
        dimensions: int,
        page_rows: int,
        sample_rows: int,
        seed: int,
    ):
        self._rows = max(1, index_vectors.count)
        self._pages = -(-self._rows // page_rows)
        num_hashes = min(self._pages.bit_length() + 1, _MAX_HASHES)
        sample = index_vectors.sample(sample_rows, dimensions)
        self._hash = BucketHash.fit(sample, index_vectors.max_norm, num_hashes, seed)

        bucket = arrow_udf(self._hash.row_buckets, "long")("embedding")
        bucketed = index_vectors.rows.withColumn("bucket", bucket)
        bucket_counts = materialize(bucketed.groupBy("bucket").count())
        chunk = shiftright("bucket", num_hashes)
        bucket_offsets = with_ordered_window_columns(
            bucket_counts, [], chunk, ["bucket"], running={"end": col("count")}
        )
        self._directory = materialize(bucket_offsets)
        self.index = materialize(self._with_page(bucketed))

    def with_home(self, queries: DataFrame) -> DataFrame:
        """Add ``pages``: one page per initial probe. Empty buckets map to an arbitrary page."""
        bucket = explode(arrow_udf(self._hash.first_probes, "array<long>")("embedding"))
        probe_pages = self._with_page(queries.select("vec_id", bucket.alias("bucket")))
        initial_pages = probe_pages.groupBy("vec_id").agg(
            collect_set("page").alias("pages")
        )
        return queries.join(initial_pages, "vec_id")

    def with_reach(self, queries: DataFrame, risk: float) -> DataFrame:
        """Add ``reach``: the candidate pages for each query.

        A row with the minimum score, ``floor``, is missed with probability at most ``risk``.
        """
        probe_fn = partial(self._hash.probes, risk, _PROBES_PER_PAGE * self._pages)

        def get_probe_buckets(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            return probe_fn(vectors, min_scores)

        bucket = explode_outer(
            arrow_udf(get_probe_buckets, "array<long>")("embedding", "floor")
        )
        probes = queries.select("vec_id", bucket.alias("bucket"))
        start = col("end") - col("count")
        end = col("end")
        pages = when(isnull("bucket"), sequence(lit(0), lit(self._pages - 1)))
        pages = pages.otherwise(sequence(self._page_at(start), self._page_at(end - 1)))
        probe_pages = probes.join(self._directory, "bucket", "left").withColumn(
            "page", explode(pages)
        )
        candidate_pages = probe_pages.groupBy("vec_id").agg(
            collect_set("page").alias("reach")
        )
        return queries.join(candidate_pages, "vec_id")

    def _with_page(self, bucketed: DataFrame) -> DataFrame:
        """Add ``page``, positioning rows in a bucket by id hash so duplicates cause no skew."""
        with_offsets = bucketed.join(self._directory, "bucket", "left").fillna(
            self._rows, ["count", "end"]
        )
        position = col("end") - 1 - pmod(xxhash64("vec_id"), col("count"))
        return with_offsets.withColumn("page", self._page_at(position)).drop(
            "bucket", "count", "end"
        )

    def _page_at(self, position: Column) -> Column:
        return floor(position / -(-self._rows // self._pages)).cast("int")


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.0002 (Page, 1977)."""
    return 0.5 + 0.5 * np.tanh(0.7978845608 * x * (1 + 0.044715 * x * x))


def _slot_probabilities(projections: np.ndarray, stddev: float) -> np.ndarray:
    """Return per-hash slot probabilities for a row normally distributed around ``projections``."""
    edges = np.arange(-3 * _SLOTS, 4 * _SLOTS + 1) - projections[:, None] % _SLOTS
    return (
        np.diff(normal_cdf(edges / stddev))
        .reshape(len(projections), -1, _SLOTS)
        .sum(axis=1)
    )


def _select_probe_buckets(
    slot_probs: np.ndarray, risk: float, max_probes: int
) -> np.ndarray | None:
    """Build bucket keys one hash at a time, pruning the least likely keys at each step.

    Each step may prune an equal share of ``risk``. Return None if over ``max_probes`` keys remain.
    """
    keys = np.zeros(1, np.int64)
    key_probs = np.ones(1)
    for next_slot_probs in slot_probs:
        keys = (keys[:, None] * _SLOTS + np.arange(_SLOTS)).ravel()
        key_probs = np.outer(key_probs, next_slot_probs).ravel()
        sorted_indices = np.argsort(key_probs, kind="stable")
        selected = sorted_indices[
            np.cumsum(key_probs[sorted_indices]) > risk / len(slot_probs)
        ][::-1]
        if len(selected) > max_probes:
            return None
        keys = keys[selected]
        key_probs = key_probs[selected]
    return keys
