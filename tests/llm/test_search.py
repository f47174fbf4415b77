"""Test approximate and exact vector search against brute force. All vectors are synthetic."""

import math
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from termlens.errors import BadDataError
from termlens.llm import multiprobe, queries, vector_pages
from termlens.llm.multiprobe import LshConfig, HashTables, approximate_neighbours
from termlens.llm.page_routing import BucketHash, PageRouter
from termlens.llm.pivot_search import exact_neighbours
from termlens.sql_specs import load_sql
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, rows_of

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]


def generate_vectors(
    distribution: str, count: int = 1500, dimensions: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((count, dimensions))
    if distribution == "uneven norms":
        return noise * rng.lognormal(0, 1.5, (count, 1))
    if distribution == "crowd of copies":
        noise[::3] = noise[0]
    if distribution == "clustered":
        noise = (
            rng.standard_normal((30, dimensions))[rng.integers(30, size=count)]
            + 0.05 * noise
        )
    return noise / np.linalg.norm(noise, axis=1, keepdims=True)


def make_embeddings_df(spark, vectors, element_type: str = "double"):
    rows = enumerate(vectors.tolist()) if isinstance(vectors, np.ndarray) else vectors
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        rows += [
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(top_ids, start=1)
        ]
    return rows


def assert_recall(
    actual: list[tuple], vectors: np.ndarray, query_stride: int, k: int
) -> None:
    actual, expected = sorted(actual), brute_force_top_k(vectors, query_stride, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query, _, neighbour, score in actual:
        assert query != neighbour and score == pytest.approx(
            vectors[query] @ vectors[neighbour], rel=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "uneven norms", "crowd of copies"]
)
def test_multiprobe_search_recall(spark, shape):
    df = make_embeddings_df(spark, generate_vectors(shape))
    result_df = approximate_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, LshConfig(page_rows=600)
    )
    assert_recall(rows_of(result_df), generate_vectors(shape), 20, 10)


def test_multiprobe_search_prunes_pages_for_clustered_vectors(spark):
    vectors = generate_vectors("clustered", 6000)
    search = vector_pages.search_pages
    df = make_embeddings_df(spark, vectors)
    queries_df = df.filter("vec_id % 20 = 0")
    with mock.patch.object(vector_pages, "search_pages", side_effect=search) as spy:
        result_df = approximate_neighbours(df, queries_df, 10, LshConfig(page_rows=150))
    assert_recall(rows_of(result_df), vectors, 20, 10)
    visits = sum(
        len(row.pages) for call in spy.call_args_list for row in call.args[1].collect()
    )
    assert visits < 0.2 * 300 * 40


def test_page_assignment_is_balanced_and_deterministic_with_duplicates(spark):
    def assign_pages(df) -> dict[int, int]:
        indexed = vector_pages.prepare_vectors(df, allow_zero=False)
        router = PageRouter(
            indexed, indexed.dimensions, page_rows=150, sample_rows=32, seed=0
        )
        return dict(rows_of(router.index.select("vec_id", "page")))

    df = make_embeddings_df(spark, generate_vectors("crowd of copies"))
    page_by_id = assign_pages(df)
    assert sorted(page_by_id) == list(range(1500))
    assert np.bincount(list(page_by_id.values())) == pytest.approx([150] * 10, rel=0.25)
    assert assign_pages(df.repartition(3)) == page_by_id


@pytest.mark.parametrize("angle", [0.0, 0.05, 0.5, 2.5])
@pytest.mark.parametrize("sample", [np.eye(2), np.array([[1, 0], [1, 0.01]])])
def test_probe_miss_rate_is_within_configured_bound(angle, sample):
    query = pa.array([[1.0, 0.0]])
    row = pa.array([[math.cos(angle), math.sin(angle)]])
    misses = 0
    for seed in range(400):
        hasher = BucketHash.fit(sample, max_norm=1.0, hashes=4, seed=seed)
        (probes,) = hasher.probes(
            0.1, 256, query, pa.array([math.cos(angle)])
        ).to_pylist()
        misses += hasher.row_buckets(row)[0].as_py() not in probes
    # Allow three standard deviations above a 10% miss rate over 400 trials.
    assert misses <= 58


def test_first_probes_cross_nearest_bucket_boundaries():
    shifts = np.array([0.5, 0.99, 0.4, 0.6, 0.7, 0.02])
    hasher = BucketHash(np.zeros((2, 6)), shifts, width=1.0, max_norm=1.0)
    buckets = ["000000", "010000", "000003", "010003"]
    assert hasher.first_probes(pa.array([[1.0]])).to_pylist() == [
        [int(key, 4) for key in buckets]
    ]


def test_returns_all_neighbours_when_initial_pages_are_too_small(spark):
    vectors = generate_vectors("clustered", 15)
    df = make_embeddings_df(spark, vectors)
    result_df = approximate_neighbours(df, df, 20, LshConfig(page_rows=2))
    assert_same_rows(rows_of(result_df), brute_force_top_k(vectors, 1, 20))


def test_probing_stops_early_for_close_neighbours():
    vectors = generate_vectors("clustered", 6000)
    tables = HashTables(np.arange(len(vectors)), vectors, 10, LshConfig())
    spy = mock.Mock(side_effect=vector_pages.in_runs)
    with (
        mock.patch.object(multiprobe, "in_runs", spy),
        mock.patch.object(vector_pages, "in_runs", spy),
    ):
        for query_id in range(50):
            tables.search(query_id, vectors[query_id])
    assert sum(len(call.args[1]) for call in spy.call_args_list) < 0.05 * 50 * len(
        vectors
    )


def test_multiprobe_search_handles_edge_case_rows(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 5.0],
        [2.0],
        [-3.0, 0.0],
        [0.0, 0.0],
        [],
        *INVALID_VECTORS,
    ]
    rows = [*enumerate(vectors), (1, [2.0, 5.0]), (3, [7.0, 0.0]), (None, [9.0, 9.0])]
    rows = with_conflicting_columns(make_embeddings_df(spark, rows, "float"))
    result_df = approximate_neighbours(
        rows, rows.filter("vec_id = 0 OR vec_id > 3"), 20
    )
    assert sorted(rows_of(result_df)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -3.0),
    ]


@pytest.mark.parametrize("shape", ["uniform", "uneven norms", "crowd of copies"])
def test_pivot_search_is_exact_with_many_ties_and_hot_pages(spark, shape):
    vectors = np.floor(4 * generate_vectors(shape, dimensions=5)).astype(np.int64)
    df = make_embeddings_df(spark, vectors, "long")
    with mock.patch.object(vector_pages, "QUERIES_PER_TASK", (10, 40)):
        result_df = exact_neighbours(df, df.filter("vec_id % 10 = 0"), 5, page_rows=100)
    assert sorted(rows_of(result_df)) == brute_force_top_k(vectors, 10, 5)


def test_pivot_search_prunes_pages_for_clustered_vectors(spark):
    vectors = generate_vectors("clustered")
    search = vector_pages.search_pages
    df = make_embeddings_df(spark, vectors)
    with mock.patch.object(vector_pages, "search_pages", side_effect=search) as spy:
        result_df = exact_neighbours(df, df.filter("vec_id % 10 = 0"), 5, page_rows=50)
    assert_same_rows(rows_of(result_df), brute_force_top_k(vectors, 10, 5))
    visits = sum(
        len(row.pages) for call in spy.call_args_list for row in call.args[1].collect()
    )
    assert visits < 0.4 * 150 * 30


def test_pivot_search_handles_edge_case_rows(spark, tmp_path):
    vectors = [[1.0, -0.001], [0.0, 0.0], [0.5], [], *INVALID_VECTORS]
    rows = [(50 * n, vector) for n, vector in enumerate(vectors)] + [
        (100, [0.5]),
        (None, [9.0]),
    ]
    with_conflicting_columns(make_embeddings_df(spark, rows, "float")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = brute_force_top_k(np.array([[256, -1], [0, 0], [128, 0], [0, 0]]), 1, 5)
    actual = sorted(rows_of(queries.top_quantized_products(spark, str(tmp_path))))
    assert actual == [
        (50 * query, rank, 50 * neighbour, score)
        for query, rank, neighbour, score in expected
    ]


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    vectors = np.array([[2**30, 1], [2**30, 1], [2**30, 3], [2**30, 2]])
    df = make_embeddings_df(spark, vectors, "long")
    result_df = exact_neighbours(df, df, 2, page_rows=3)
    assert sorted(rows_of(result_df)) == brute_force_top_k(vectors, 1, 2)
    overflow_df = make_embeddings_df(spark, 16 * vectors, "long")
    with pytest.raises(BadDataError):
        exact_neighbours(overflow_df, overflow_df, 1)


@pytest.mark.parametrize("search", [approximate_neighbours, exact_neighbours])
def test_returns_no_neighbours_for_empty_inputs_or_self_match_only(spark, search):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(1, [1.0])])
    for df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert search(df, queries_df, 3).collect() == []


def test_queries_match_reference_on_full_table(spark, typical_data):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(typical_data, "embeddings")]
    )
    assert_recall(
        rows_of(queries.nearest_embeddings(spark, typical_data)), vectors, 20, 20
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{typical_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(load_sql("top_quantized_products")).fetchall()
    assert sorted(
        rows_of(queries.top_quantized_products(spark, typical_data))
    ) == sorted(expected)
