"""Tests for stored tables, data directories and the shared working directory."""

from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col, lit

from termlens.errors import SourceError, TableExistsError, TermlensError
from termlens.operators.rows import sum_per_key
from termlens.sources import folders
from termlens.sources.stored import SingleWriterCache, StoredTable
from termlens.sources.tables import read_table, require_table, stream_table
from termlens.sources.workspace import materialize, get_shared_folder
from tests.support import (
    SimulatedCrash,
    list_paths_recursively,
    rows_of,
    stop_during_write,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_create_raises_or_skips_when_table_exists(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(SourceError):
        table.read()
    table.create(spark.range(2))
    table.create(spark.range(5), if_absent=True)
    with pytest.raises(TableExistsError):
        table.create(spark.range(5))
    assert ids(table.read()) == [0, 1]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.create(spark.range(2))
    snapshot = table.read()
    original_paths = list_paths_recursively(tmp_path)
    table.replace(snapshot.select((col("id") + 10).alias("id")))
    assert (ids(snapshot), ids(table.read())) == ([0, 1], [10, 11])
    assert original_paths < list_paths_recursively(tmp_path)
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["000001-full"]


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.create(spark.range(2))
    with pytest.raises(Exception, match="no luck"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "no luck").isNull())
        )
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0, 1]
    assert table.obsolete_folders() == []


def test_batch_retries_are_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.add(spark.range(2), "first")
    with stop_during_write(1), pytest.raises(SimulatedCrash):
        table.add(spark.range(2, 4), "second")
    assert ids(table.read()) == [0, 1] and not table.holds("second")
    table.add(spark.range(2, 4), "second")
    table.add(spark.range(2, 4), "second")
    assert (ids(table.read()), ids(table.read_batch("second"))) == (
        [0, 1, 2, 3],
        [2, 3],
    )


def test_changes_are_aggregated_with_tiered_compaction(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), partial(sum_per_key, measures=["n"]), merge_every=3
    )
    folder_counts = []
    for size in [*range(1, 14), 1, 12]:
        table.add(spark.range(size).withColumn("n", lit(1)), f"batch{size}")
        folder_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert dict(rows_of(table.read())) == {key: 13 - key for key in range(13)}
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 3, 3]


def test_interrupted_compaction_does_not_lose_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), merge_every=2)
    table.add(spark.range(2), "first")
    with stop_during_write(2), pytest.raises(SimulatedCrash):
        table.add(spark.range(2, 4), "second")
    assert ids(table.read()) == [0, 1, 2, 3]
    table.add(spark.range(2, 4), "second")
    assert ids(table.read()) == [0, 1, 2, 3]
    obsolete = {Path(folder).name for folder in table.obsolete_folders()}
    assert obsolete == {"000001-added-first", "000003-merged-1"}


def test_single_writer_cache_avoids_directory_listings_even_after_failed_write(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), merge_every=2)
    cache = SingleWriterCache()
    with cache.turn():
        table.add(spark.range(1), "batch0")
    with mock.patch.object(
        folders, "children", side_effect=AssertionError
    ), cache.turn():
        with stop_during_write(1), pytest.raises(SimulatedCrash):
            table.add(spark.range(1, 2), "batch1")
        for batch_id in [1, 2, 3, 3, 4, 5, 6, 7, 7]:
            table.add(spark.range(batch_id, batch_id + 1), f"batch{batch_id}")
        assert (ids(table.read()), ids(table.read_batch("batch7"))) == (
            list(range(8)),
            [7],
        )
        assert len(table._versions()) == 4 < len(list(tmp_path.iterdir()))
    StoredTable(spark, str(tmp_path)).add(spark.range(8, 9), "later")
    assert ids(table.read()) == list(range(9))


def test_changes_reads_only_requested_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), merge_every=2, part=col("id") % 3)
    table.add(spark.range(0), "empty")
    assert table.read().dtypes == [("id", "bigint")] and ids(table.changes({0})) == []
    table.add(spark.range(-2, 5), "first")
    table.add(spark.range(5, 8), "second")
    assert (
        ids(table.changes({-1, 1})) == [-1, 1, 4, 7] and ids(table.changes({9})) == []
    )
    assert ids(StoredTable(spark, str(tmp_path)).read()) == list(range(-2, 8))


def test_replace_where_overwrites_only_existing_rows_matching_predicate(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.create(spark.range(6))
    table.replace_where("id < 3", spark.range(1))
    table.add(spark.range(2, 3), "later")
    with stop_during_write(1), pytest.raises(SimulatedCrash):
        table.replace_where("id >= 0", spark.range(0))
    assert ids(table.read()) == [0, 2, 3, 4, 5]
    table.replace_where("id % 2 = 0", spark.range(8, 9))
    assert ids(table.read()) == [3, 5, 8]


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError):
        StoredTable(spark, str(tmp_path)).add(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("read", [read_table, require_table, stream_table])
def test_missing_table_error_includes_table_name(spark, tmp_path, read):
    with pytest.raises(SourceError, match="no table user_logs"):
        read(spark, str(tmp_path), "user_logs")


def test_missing_column_error_includes_column_name(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "departments.parquet"))
    with pytest.raises(SourceError, match="department_name"):
        require_table(spark, str(tmp_path), "departments")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(TermlensError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
