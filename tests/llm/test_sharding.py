"""Test k-d tree sharding and the weighted cutoffs it is built on."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from termlens.llm import queries
from termlens.llm.sharding import plan_shards, write_shards
from termlens.llm.weighted_cuts import KEY_BITS, find_weighted_cutoffs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


def get_validated_shard_sizes(manifest: list) -> dict[int, int]:
    """Return each shard's total size, after asserting that its slots are contiguous from 0."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in manifest:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return dict(sizes)


def test_cutoffs_minimize_error_from_target_weights(spark):
    rng = random.Random(1)
    keys = [
        0,
        2**KEY_BITS - 1,
        *(rng.getrandbits(rng.randint(1, KEY_BITS)) for _ in range(300)),
    ]
    targets = dict(enumerate([-5.0, 0.0, 700.0, 5000.5, 14_000.0, 1e9]))
    points = [(group, key, rng.randint(1, 99)) for group in targets for key in keys]
    cutoffs = find_weighted_cutoffs(
        spark.createDataFrame(points, "group int, key long, weight long"),
        spark.createDataFrame([*targets.items(), (9, 1.0)], "group int, goal double"),
        precision=0,
    )
    cutoffs = dict(rows_of(cutoffs))
    assert cutoffs.keys() == targets.keys()

    def compute_error(group: int, cutoff: int) -> float:
        return abs(
            sum(w for g, key, w in points if g == group and key <= cutoff)
            - targets[group]
        )

    for group, cutoff in cutoffs.items():
        assert compute_error(group, cutoff) == min(
            compute_error(group, key) for key in [-1, *keys]
        )


def test_splits_grid_into_quadrants_along_widest_dimension(spark):
    cells = list(itertools.product(range(8), repeat=2))
    rows = [(n, f"{n:09}", 1000.0 * x, y) for n, (x, y) in enumerate(cells)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, x double, y int")
    manifest = plan_shards(docs, ["x", "y"], target_bytes=160).collect()
    assert get_validated_shard_sizes(manifest) == dict.fromkeys(range(4), 160)
    quadrants = {n: 2 * (x // 4) + y // 4 for n, (x, y) in enumerate(cells)}
    assert {row.doc_id: row.shard for row in manifest} == quadrants


def test_median_is_weighted_by_bytes(spark):
    docs = make_documents_df(spark, [*(f"{n:09}" for n in range(10)), "x" * 99])
    manifest = plan_shards(docs, ["n_chars"], shards=2).collect()
    assert [row.doc_id for row in manifest if row.shard == 1] == [10]


def test_duplicates_are_colocated_unless_they_skew_a_shard(spark):
    rows = [{"text": f"{n % 200:09}", "source": f"s{n % 7}"} for n in range(600)]
    rows += [{"text": "the crowd", "source": "s0"}] * 600
    manifest = plan_shards(
        make_documents_df(spark, rows), ["source"], shards=3
    ).collect()
    assert all(
        abs(size - 4000) <= 30 for size in get_validated_shard_sizes(manifest).values()
    )
    shard_counts = Counter(
        crc for crc, _ in {(row.text_crc32, row.shard) for row in manifest}
    )
    assert [crc for crc, count in shard_counts.items() if count > 1] == [
        zlib.crc32(b"the crowd")
    ]


def test_edge_case_rows_are_sharded_deterministically_and_written_once(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        *[{"doc_id": 3, "text": "twice"}] * 2,
        {"doc_id": None},
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    docs = docs.selectExpr(
        "*", "double(array('NaN', 'Inf', '1', '2', NULL)[doc_id % 5]) AS x"
    )
    manifest = plan_shards(docs, ["x", "lang", "n_chars"], shards=2)
    texts = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows([row[:3] for row in manifest.collect()], expected)
    assert set(get_validated_shard_sizes(manifest.collect())) == {0, 1}
    rerun_manifest = plan_shards(
        docs.repartition(3), ["x", "lang", "n_chars"], shards=2
    )
    assert_same_rows(rows_of(rerun_manifest), rows_of(manifest))

    write_shards(docs, manifest, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    normalized_dfs = (
        df.drop("shard", "slot").fillna(-1.0, "x") for df in (written_df, docs)
    )
    assert_same_rows(*map(rows_of, normalized_dfs))
    for shard_dir in tmp_path.glob("shards/shard=*"):
        files = [pq.ParquetFile(file) for file in sorted(shard_dir.glob("*.parquet"))]
        slots = [
            slot for file in files for slot in file.read(["slot"])["slot"].to_pylist()
        ]
        assert slots == sorted(slots)


def test_empty_input_and_invalid_sizing_arguments(spark):
    assert plan_shards(make_documents_df(spark, []), ["lang"], shards=2).collect() == []
    assert (
        plan_shards(make_documents_df(spark, []), ["lang"], target_bytes=9).collect()
        == []
    )
    for kwargs in ({}, {"shards": 0}, {"shards": 2, "target_bytes": 9}):
        with pytest.raises(ValueError):
            plan_shards(make_documents_df(spark, []), ["lang"], **kwargs)


def test_query_balances_shards_on_full_corpus(spark, typical_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(typical_data, "documents")
    }
    manifest = queries.shard_manifest(spark, typical_data).collect()
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    sizes = get_validated_shard_sizes(manifest)
    max_doc_size = max(row.size for row in manifest)
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max_doc_size for size in sizes.values()
    )
