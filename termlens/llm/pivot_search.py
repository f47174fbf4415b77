"""Exact top-k search in a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, and the index is
range-partitioned into pages on that key. By the triangle inequality, a row within ``r`` of a query
lies in the annulus of rows whose pivot distance is within ``r`` of the query's.

A query first searches the page containing its own key, which bounds the search radius. It then
scans only the pages that overlap the annuli for that radius. Within a page, the annuli are expanded
incrementally until they cover the distance to the k-th best row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id
from pyspark.sql.types import IntegralType

from termlens.errors import BadDataError
from termlens.llm import vector_pages
from termlens.llm.batches import concat_ranges, with_batch_columns
from termlens.llm.vector_pages import (
    TopKAccumulator,
    as_matrix,
    lift_queries,
    lift_rows,
    score_to_radius,
)
from termlens.sources.workspace import materialize

# The directory has at most one entry per page plus one per pivot, so it stays below 32 MB.
MAX_PAGES = 1 << 20
# Tolerance added to all bounds; far larger than the rounding error of a unit-sphere distance.
_EPSILON = 1e-6
_DIAMETER = 2.0
_INITIAL_RADIUS = 1 / 64


@dataclass(frozen=True)
class _Pivots:
    """Pivots on the unit sphere, and the norm used to scale rows onto that sphere."""

    points: np.ndarray
    max_norm: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, self.points.shape[1] - 1)

    def keys(self, vectors: pa.Array) -> list[np.ndarray]:
        """Return each indexed vector's nearest pivot and its distance to that pivot."""
        distances = _distances(
            lift_rows(self.matrix(vectors), self.max_norm), self.points
        )
        return [distances.argmin(axis=1), distances.min(axis=1)]


@dataclass(frozen=True)
class _PageDirectory:
    """Min (``inner``) and max (``outer``) distance per ``page`` and ``pivot``, for page pruning."""

    pivots: _Pivots
    page: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def home_pages(self, vectors: pa.Array) -> pa.Array:
        """Return the page whose key range contains, or is closest to, each query's key."""
        pages = [
            self.page[np.lexsort((annulus_distances, pivot_distances))[:1]]
            for pivot_distances, annulus_distances, _ in self._bearings(vectors)
        ]
        return pa.array(pages, pa.list_(pa.int32()))

    def pages_in_reach(self, vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        """Return the pages that may contain a row with at least each query's minimum score."""
        pages = [
            np.unique(
                self.page[
                    annulus_distances <= score_to_radius(min_score, scale) + _EPSILON
                ]
            )
            for (_, annulus_distances, scale), min_score in zip(
                self._bearings(vectors), min_scores.to_pylist()
            )
        ]
        return pa.array(pages, pa.list_(pa.int32()))

    def _bearings(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield each query's distances to every entry's pivot and annulus, and its score scale."""
        for point, norm in zip(*lift_queries(self.pivots.matrix(vectors))):
            pivot_distances = _distances(point, self.pivots.points)[self.pivot]
            annulus_distances = np.maximum(
                self.inner - pivot_distances, pivot_distances - self.outer
            )
            yield pivot_distances, annulus_distances, norm * self.pivots.max_norm


def exact_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    page_rows: int = 16_384,
    max_pivots: int = 1024,
) -> DataFrame:
    """Return each query's exact top ``k`` neighbours by inner product.

    Both inputs need ``vec_id`` and ``embedding``. The output columns are ``query_id``, ``rank``,
    ``vec_id`` and ``score``. Scores are 64-bit integers if both inputs hold integer vectors, and
    doubles otherwise. Ties are broken by the smaller id, and a query never matches its own id. The
    pivots are a sample of at most ``max_pivots`` rows; neither they nor ``page_rows`` affect the
    result.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Zero vectors
    are included, and shorter or empty vectors are zero-padded. Rows are deduplicated by id, keeping
    the vector that sorts first. Other columns are ignored, and empty input yields an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index_vectors = vector_pages.prepare_vectors(rows, allow_zero=True)
    query_vectors = vector_pages.prepare_vectors(queries, allow_zero=True)
    score_type = _infer_score_type(index_vectors, query_vectors)

    num_pivots = min(max_pivots, math.isqrt(index_vectors.count))
    sample = index_vectors.sample(
        num_pivots, max(index_vectors.dimensions, query_vectors.dimensions)
    )
    pivots = _Pivots(lift_rows(sample, index_vectors.max_norm), index_vectors.max_norm)
    index, directory = _build_index(index_vectors, pivots, page_rows)

    def with_candidate_pages(bounded_queries: DataFrame) -> DataFrame:
        candidate_pages = arrow_udf(directory.pages_in_reach, "array<int>")(
            "embedding", "floor"
        )
        return bounded_queries.withColumn("reach", candidate_pages)

    initial_pages = arrow_udf(directory.home_pages, "array<int>")("embedding")
    routed_queries = query_vectors.rows.withColumn("pages", initial_pages)
    search_fn = partial(_search_page, pivots, k)
    return vector_pages.search_pages_in_two_passes(
        index, routed_queries, with_candidate_pages, search_fn, k, score_type
    )


def _infer_score_type(
    index_vectors: vector_pages.Vectors, query_vectors: vector_pages.Vectors
) -> str:
    element_types = [
        vectors.rows.schema["embedding"].dataType.elementType
        for vectors in (index_vectors, query_vectors)
    ]
    if not all(
        isinstance(element_type, IntegralType) for element_type in element_types
    ):
        return "double"
    if index_vectors.max_norm * query_vectors.max_norm >= 2**63 * (1 - _EPSILON):
        raise BadDataError(
            "inner products of these integer vectors may not fit 64 bits"
        )
    return "long"


def _build_index(
    vectors: vector_pages.Vectors, pivots: _Pivots, page_rows: int
) -> tuple[DataFrame, _PageDirectory]:
    num_pages = max(1, -(-vectors.count // page_rows))
    if num_pages > MAX_PAGES:
        raise ValueError(
            f"{vectors.count} rows need larger pages than {page_rows} rows"
        )
    key_schema = "pivot int, distance double"
    keyed = with_batch_columns(
        vectors.rows, col("embedding"), key_schema, pivots.keys, 1 << 16
    )
    # Include the id in the partition key so identical vectors can also be split across pages.
    partitioned = keyed.repartitionByRange(num_pages, "pivot", "distance", "vec_id")
    index = materialize(partitioned.withColumn("page", spark_partition_id()))
    entries = (
        index.groupBy("page", "pivot")
        .agg(F.min("distance"), F.max("distance"))
        .toArrow()
    )
    return index, _PageDirectory(
        pivots, *(column.to_numpy() for column in entries.columns)
    )


def _search_page(
    pivots: _Pivots, k: int, page: pa.Table, queries: pa.Table
) -> Iterator[TopKAccumulator]:
    page = page.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    ids = page["vec_id"].to_numpy()
    vectors = pivots.matrix(page["embedding"])
    pivot_ids, pivot_indices = np.unique(page["pivot"].to_numpy(), return_inverse=True)
    # Space the pivots' key ranges far enough apart that no annulus overlaps another pivot's rows.
    key_offsets = 4 * _DIAMETER * np.arange(len(pivot_ids))
    keys = key_offsets[pivot_indices] + page["distance"].to_numpy()
    pivot_points = pivots.points[pivot_ids]

    query_matrix = pivots.matrix(queries["embedding"])
    query_ids = queries["vec_id"].to_pylist()
    min_scores = queries["floor"].to_pylist()
    for query_id, min_score, query, point, norm in zip(
        query_ids, min_scores, query_matrix, *lift_queries(query_matrix)
    ):
        top_k = TopKAccumulator(query_id, query, k, min_score)
        query_keys = key_offsets + _distances(point, pivot_points)
        starts = ends = keys.searchsorted(query_keys)
        radius, scale = 0.0, norm * pivots.max_norm
        while radius < (
            required_radius := min(score_to_radius(top_k.floor, scale), _DIAMETER)
            + _EPSILON
        ):
            radius = min(required_radius, max(2 * radius, _INITIAL_RADIUS))
            new_starts = keys.searchsorted(query_keys - radius)
            new_ends = keys.searchsorted(query_keys + radius, "right")
            candidate_indices = concat_ranges(
                np.concatenate([new_starts, ends]), np.concatenate([starts, new_ends])
            )
            top_k.meet(candidate_indices, ids, vectors)
            starts, ends = new_starts, new_ends
        yield top_k


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))
