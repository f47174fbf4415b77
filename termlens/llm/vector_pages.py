"""Shared helpers for both vector searches: vector validation and routing queries to index pages.

An index is partitioned into pages of bounded size. A task holds one page and a bounded number of
queries; hot pages are replicated across tasks. Only each task's top-k rows are merged.

Both searches rank by inner product but index by distance. Vectors are scaled into the unit ball and
lifted onto the unit sphere with an extra coordinate, so a larger inner product means a smaller
distance to the normalised query (Bachrach et al., 2014).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    xxhash64,
)

from termlens.sources.workspace import materialize

# Each task needs a copy of its page, so use the largest tasks that still keep the cluster busy.
QUERIES_PER_TASK = (1024, 32_768)
_VALUES_IN_CACHE = 1 << 16


class Vectors(NamedTuple):
    """Materialized ``vec_id`` and ``embedding`` rows, their count, max dimension and max norm."""

    rows: DataFrame
    count: int
    dimensions: int
    max_norm: float

    def sample(self, size: int, dimensions: int) -> np.ndarray:
        """Return a matrix of at most ``size`` vectors, sampled by a hash of their ids."""
        sampled = self.rows.orderBy(xxhash64("vec_id")).limit(size)
        return as_matrix(sampled.toArrow()["embedding"], dimensions)


def prepare_vectors(rows: DataFrame, allow_zero: bool) -> Vectors:
    """Filter to finite vectors with an id, and deduplicate by id, keeping the minimum vector."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_allowed = lit(allow_zero) | exists("embedding", lambda x: x != 0)
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_finite & is_allowed)
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = materialize(by_id.agg(F.min("embedding").alias("embedding")))
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, dimensions, max_norm = deduplicated.agg(
        F.count("*"), F.max(F.size("embedding")), sqrt(F.max(squared_norm))
    ).first()
    return Vectors(deduplicated, count, dimensions or 0, max_norm or 1.0)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded int64 or float64 matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), dimensions), np.int64 if values.dtype.kind == "i" else float
    )
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = values
    return matrix


def lift_rows(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    """Map indexed vectors onto the unit sphere by scaling them and appending a coordinate."""
    scaled = matrix / max_norm
    extra_coordinate = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
    return np.column_stack([scaled, extra_coordinate])


def lift_queries(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised queries with a zero coordinate appended, and their original norms."""
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = matrix / np.where(norms > 0, norms, 1)[:, None]
    return np.column_stack([unit_vectors, np.zeros(len(matrix))]), norms


def score_to_radius(score: float, scale: float) -> float:
    """Convert an inner product score to a Euclidean distance from the lifted query.

    ``scale`` is the query's norm times the norm that the rows were scaled by.
    """
    return math.sqrt(max(2 - 2 * (score / scale), 0)) if scale else math.inf


def in_runs(matrix: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the selected matrix rows in cache-sized chunks. Always yields at least one chunk."""
    chunk_size = 1 + _VALUES_IN_CACHE // (1 + matrix.shape[1])
    return (
        matrix.take(rows[i : i + chunk_size], axis=0)
        for i in range(0, len(rows) + 1, chunk_size)
    )


def kth_largest(values: np.ndarray, k: int) -> float:
    """Return the k-th largest value, or negative infinity if there are fewer than ``k``."""
    return np.partition(values, -k)[-k] if len(values) >= k else -math.inf


class TopKAccumulator:
    """The running top ``k`` rows for one query by exact inner product, with ties to smaller ids."""

    def __init__(
        self, query_id: int, query: np.ndarray, k: int, floor: float = -math.inf
    ):
        self.query_id = query_id
        self._query = query
        self._k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.floor = floor

    def meet(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score new ``rows`` of a page, updating the top k and the score threshold ``floor``."""
        rows = rows[ids[rows] != self.query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie.
        chunk_scores = [
            np.einsum("ij,j->i", chunk, self._query) for chunk in in_runs(vectors, rows)
        ]
        ids = ids[rows]
        scores = np.concatenate(chunk_scores)
        is_candidate = (scores >= self.floor) & (scores >= kth_largest(scores, self._k))
        ids = np.concatenate([self.ids, ids[is_candidate]])
        scores = np.concatenate(
            [self.scores.astype(scores.dtype), scores[is_candidate]]
        )
        top_k = np.lexsort((ids, -scores))[: self._k]
        self.ids, self.scores = ids[top_k], scores[top_k]
        if len(top_k) == self._k:
            self.floor = self.scores[-1]


def search_pages_in_two_passes(
    index: DataFrame,
    queries: DataFrame,
    with_candidate_pages: Callable[[DataFrame], DataFrame],
    search: Callable[[pa.Table, pa.Table], Iterable[TopKAccumulator]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Return each query's top ``k`` rows, searching its initial pages and then other candidates.

    Queries list their initial pages in ``pages``. The k-th score there becomes their ``floor``, and
    ``with_candidate_pages`` adds ``reach``, the pages that may hold a row meeting that threshold.
    """
    first_requests = materialize(queries.withColumn("floor", lit(-math.inf)))
    first_results = materialize(search_pages(index, first_requests, search, score_type))

    kth_score = get(sort_array(collect_list("score"), asc=False), k - 1).cast("double")
    thresholds = first_results.groupBy(col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    bounded = (
        first_requests.drop("floor")
        .join(thresholds, "vec_id", "left")
        .fillna({"floor": -math.inf})
    )
    second_requests = with_candidate_pages(bounded).withColumn(
        "pages", array_except("reach", "pages")
    )
    second_results = search_pages(
        index, materialize(second_requests.drop("reach")), search, score_type
    )
    return top_k_per_query(first_results.union(second_results), k)


def search_pages(
    index: DataFrame,
    requests: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterable[TopKAccumulator]],
    score_type: str,
) -> DataFrame:
    """Run ``search(page, queries)`` on executors and return ``query_id``, ``vec_id`` and ``score``.

    ``index`` has a ``page`` column, and ``requests`` has an array of ``pages`` to search. Pages
    that no query requests are not sent to a search task.
    """
    probes = requests.withColumn("page", explode("pages")).drop("pages")
    page_stats = materialize(probes.groupBy("page").count())
    (total_probes,) = page_stats.agg(F.sum("count")).first()
    target_tasks = 2 * index.sparkSession.sparkContext.defaultParallelism
    queries_per_task = int(
        np.clip((total_probes or 0) / target_tasks, *QUERIES_PER_TASK)
    )
    page_stats = page_stats.select(
        "page", ceil(col("count") / queries_per_task).alias("lanes")
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    query_salt = pmod(xxhash64("vec_id", "page"), col("lanes"))
    pages = index.join(page_stats, "page").withColumn("lane", all_salts).drop("lanes")
    queries = (
        probes.join(page_stats, "page").withColumn("lane", query_salt).drop("lanes")
    )

    def search_group(page: pa.Table, page_queries: pa.Table) -> pa.Table:
        results = (
            list(search(page, page_queries)) if len(page) and len(page_queries) else []
        )
        query_ids = [np.full(len(top_k.ids), top_k.query_id) for top_k in results]
        arrow_score_type = pa.int64() if score_type == "long" else pa.float64()
        return pa.table(
            {
                "query_id": pa.chunked_array(query_ids, pa.int64()),
                "vec_id": pa.chunked_array(
                    [top_k.ids for top_k in results], pa.int64()
                ),
                "score": pa.chunked_array(
                    [top_k.scores for top_k in results], arrow_score_type
                ),
            }
        ).combine_chunks()

    cogrouped = pages.groupBy("page", "lane").cogroup(queries.groupBy("page", "lane"))
    return cogrouped.applyInArrow(
        search_group, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
