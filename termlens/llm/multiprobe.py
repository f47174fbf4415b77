"""Approximate nearest neighbour search with multiprobe p-stable LSH (Datar et al., 2004; Lv et al.,
2007).

Each hash quantises a Gaussian projection into slots, and a table's bucket is a combination of
slots. A neighbour outside the query's bucket is usually off by one slot in a few hashes, towards
the nearer boundary. Queries probe these perturbed buckets across all tables, most probable first.

The same probabilities give the stopping criterion: the search ends once a row as close as the
current k-th neighbour would have been found with the target probability. The number of probes
therefore adapts to the data, and recall needs no tuning.

The index is partitioned into pages. A coarser hash from the same family assigns rows to pages and
is probed first, so each query is routed only to the pages likely to contain its neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm import vector_pages
from termlens.llm.batches import concat_ranges
from termlens.llm.page_routing import PageRouter, normal_cdf
from termlens.llm.vector_pages import (
    TopKAccumulator,
    as_matrix,
    in_runs,
    kth_largest,
    lift_queries,
    lift_rows,
    score_to_radius,
)

# Slot width as a multiple of the typical distance to the k-th neighbour.
_SLOT_WIDTH = 2.5
_PROBE_GROWTH = 1.6


@dataclass(frozen=True)
class LshConfig:
    """Index and search parameters for multiprobe LSH.

    Every row is indexed in one page of about ``page_rows`` rows. Each slot width is estimated from
    ``sample_rows`` rows. ``routing_risk`` is the probability of skipping the page that holds a
    query's k-th neighbour, and ``recall`` is the probability of finding that neighbour when its
    page is searched. Closer neighbours are more likely to be found.
    """

    tables: int = 24
    hashes: int = 9
    recall: float = 0.95
    routing_risk: float = 0.01
    page_rows: int = 32_768
    sample_rows: int = 32
    seed: int = 0


def approximate_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, hashing: LshConfig = LshConfig()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs must have ``vec_id`` and ``embedding``. The output has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. The score is the exact inner product in double precision, ranked in
    descending order with ties broken by the smaller id. A query never matches its own id. If its
    buckets are exhausted, the rest of the page is scanned, so it gets ``k`` results whenever that
    many rows are available.

    Rows with a null id are skipped, as are vectors that are null, empty or zero, or contain null or
    non-finite values. Duplicate ids are deduplicated by keeping the smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = vector_pages.prepare_vectors(rows, allow_zero=False)
    prepared_queries = vector_pages.prepare_vectors(queries, allow_zero=False)
    dimensions = max(corpus.dimensions, prepared_queries.dimensions)
    router = PageRouter(
        corpus, dimensions, hashing.page_rows, hashing.sample_rows, hashing.seed
    )
    routed_queries = router.with_home(prepared_queries.rows)
    expand_routes = partial(router.with_reach, risk=hashing.routing_risk)
    search = partial(_search_page, hashing, k, dimensions)
    return vector_pages.search_pages_in_two_passes(
        router.index, routed_queries, expand_routes, search, k, "double"
    )


def _search_page(
    hashing: LshConfig, k: int, dimensions: int, page: pa.Table, queries: pa.Table
) -> Iterator[TopKAccumulator]:
    page = page.sort_by("vec_id")
    vectors = as_matrix(page["embedding"], dimensions).astype(float, copy=False)
    tables = HashTables(page["vec_id"].to_numpy(), vectors, k, hashing)
    query_vectors = as_matrix(queries["embedding"], dimensions)
    return map(
        tables.search,
        queries["vec_id"].to_pylist(),
        query_vectors,
        queries["floor"].to_pylist(),
    )


class HashTables:
    """LSH tables for one page, stored as a single sorted array of bucket keys."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, hashing: LshConfig
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._recall = hashing.recall
        self._max_norm = np.linalg.norm(vectors, axis=1).max() or 1.0
        points = lift_rows(vectors, self._max_norm)
        self._rough_points = points[:, :-1].astype(np.float32)

        rng = np.random.default_rng(hashing.seed)
        shape = (hashing.tables, hashing.hashes)
        sample = vectors[rng.integers(len(vectors), size=hashing.sample_rows)]
        self._width = _SLOT_WIDTH * _median_neighbour_distance(
            points, lift_queries(sample)[0], k
        )
        self._directions = rng.standard_normal((*shape, points.shape[1])) / self._width
        self._shifts = rng.random(shape)
        # Keys are linear in the slots, so a perturbation just adds an offset. Overflow is harmless.
        self._factors = rng.integers(2**63, size=shape)
        self._salts = rng.integers(2**63, size=hashing.tables)
        self._perturbations = (
            np.arange(2**hashing.hashes) >> np.arange(hashing.hashes)[:, None] & 1
        )
        self._crossings = self._perturbations.astype(float)

        table_params = zip(self._directions, self._shifts, self._factors, self._salts)
        keys = np.concatenate(
            [
                np.floor(points @ directions.T + shifts).astype(np.int64) @ factors
                + salt
                for directions, shifts, factors, salt in table_params
            ]
        )
        order = np.argsort(keys)
        self._members = order % len(points)
        self._buckets, starts = np.unique(keys[order], return_index=True)
        self._starts = np.append(starts, len(keys))

    def search(
        self, query_id: int, query: np.ndarray, floor: float = -np.inf
    ) -> TopKAccumulator:
        """Find the top k rows by probing buckets in growing batches, scoring candidates once."""
        (point,), (norm,) = lift_queries(query[None])
        slots, position = np.divmod(self._directions @ point + self._shifts, 1)
        base_keys = (slots.astype(np.int64) * self._factors).sum(axis=1) + self._salts
        key_deltas = np.where(position < 0.5, -self._factors, self._factors)
        keys = (base_keys[:, None] + key_deltas @ self._perturbations).ravel()
        margin = np.minimum(position, 1 - position)
        # Quantise log probabilities to steps of 0.01 so that a radix sort can be used.
        probe_costs = -100 * self._log_chances(margin, self._width / _SLOT_WIDTH)
        probe_order = np.argsort(probe_costs.astype(np.uint16), kind="stable")

        top_k = TopKAccumulator(query_id, query, self._k, floor)
        unseen = np.ones(len(self._ids), bool)
        start, end = 0, 2 * len(base_keys)
        while start < len(probe_order):
            candidates = np.flatnonzero(
                self._in_buckets(keys[probe_order[start:end]]) & unseen
            )
            unseen[candidates] = False
            top_k.meet(self._contenders(candidates, point), self._ids, self._vectors)
            radius = score_to_radius(top_k.floor, norm * self._max_norm)
            if (
                self._chance_of_meeting(margin, radius, probe_order[:end])
                >= self._recall
            ):
                return top_k
            start, end = end, int(end * _PROBE_GROWTH)
        top_k.meet(np.flatnonzero(unseen), self._ids, self._vectors)
        return top_k

    def _contenders(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Prefilter candidate rows by float32 score, allowing for worst-case rounding error."""
        query = point[:-1].astype(np.float32)
        scores = np.concatenate(
            [chunk @ query for chunk in in_runs(self._rough_points, rows)]
        )
        error_bound = (len(query) + 2) * np.finfo(np.float32).eps
        # Use k + 1 because one of the top rows may be the query itself.
        return rows[scores >= kth_largest(scores, self._k + 1) - 2 * error_bound]

    def _in_buckets(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any of the given buckets."""
        indices = self._buckets.searchsorted(keys)
        indices = indices[self._buckets.take(indices, mode="clip") == keys]
        mask = np.zeros(len(self._ids), bool)
        mask[
            self._members[
                concat_ranges(self._starts[indices], self._starts[indices + 1])
            ]
        ] = True
        return mask

    def _log_chances(self, margin: np.ndarray, radius: float) -> np.ndarray:
        """Return the log probability that a row at distance ``radius`` falls in each bucket.

        There is one bucket per table and perturbation. ``margin`` is the distance, in slots, from
        each of the query's projections to the nearest boundary.
        """
        edges = np.stack([margin - 1, margin, margin + 1]) * (
            self._width / max(radius, 1e-9)
        )
        log_same, log_adjacent = np.log(
            np.maximum(np.diff(normal_cdf(edges), axis=0), 1e-30)
        )
        return (
            log_same.sum(axis=1)[:, None] + (log_adjacent - log_same) @ self._crossings
        ).ravel()

    def _chance_of_meeting(
        self, margin: np.ndarray, radius: float, probes: np.ndarray
    ) -> float:
        probabilities = np.exp(self._log_chances(margin, radius)[probes])
        return 1 - np.prod(
            1 - np.bincount(probes // self._perturbations.shape[1], probabilities)
        )


def _median_neighbour_distance(points: np.ndarray, sample: np.ndarray, k: int) -> float:
    """Return the sample's median k-th neighbour distance, ignoring zeros caused by duplicates."""
    kth_similarity = np.sort(sample @ points.T, axis=1)[:, -min(k + 1, len(points))]
    distances = np.sqrt(np.maximum(2 - 2 * kth_similarity, 0))
    nonzero_distances = distances[distances > 1e-6]
    return float(np.median(nonzero_distances)) if len(nonzero_distances) else 1.0
