"""Versioned Parquet tables that are safe against failed or retried writes.

Spark's overwrite mode deletes the old rows before the new ones exist, and its append mode
duplicates rows when a job is rerun. Each write here creates a numbered version folder instead::

    user_logs/000001-full/            full snapshot; supersedes all earlier versions
    user_logs/000002-added-step2/     rows appended by the batch named "step2"
    user_logs/000009-merged-2/        compaction of the versions from number 2 onward
    user_logs/000010-revised/         overwrites the earlier rows that match a condition

A version is committed once Spark has written its ``_SUCCESS`` marker. Nothing is ever deleted, and
a table supports only one writer at a time.
"""

import json
import math
import re
from collections.abc import Callable, Container, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from termlens.errors import SourceError, TableExistsError
from termlens.sources import folders

CombineFunction = Callable[[DataFrame], DataFrame]

_FULL, _ADDED, _MERGED, _REVISED = _KINDS = "full", "added", "merged", "revised"
_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)-({'|'.join(_KINDS)})(?:-([\w.-]+))?", re.ASCII
)
_PARTITION_NAME_PATTERN = re.compile(r"part=(-?\d+)")
_COLUMNS_FILE = "_columns.json"
_CONDITION_FILE = "_replaces.sql"


class _Version(NamedTuple):
    """A single write, covering the versions from ``first`` through its own ``number``."""

    number: int
    first: int
    batch: str | None
    path: str

    @classmethod
    def parse(cls, table_path: str, match: re.Match) -> "_Version":
        number = int(match[1])
        kind = match[2]
        suffix = match[3]
        if kind == _MERGED:
            return cls(number, int(suffix), None, f"{table_path}/{match[0]}")
        return cls(
            number, 1 if kind == _FULL else number, suffix, f"{table_path}/{match[0]}"
        )


_version_cache: ContextVar[dict[str, list[_Version]]] = ContextVar("followed")


class SingleWriterCache:
    """A version cache for a long-running job that is the only writer of its tables.

    After its first write to a table, the job stops listing that folder. The cache tracks the job's
    own writes and evicts superseded versions, so a long history does not slow batches down.
    From then on, only a table's most recently written batch can be replayed safely.
    """

    def __init__(self):
        self._versions: dict[str, list[_Version]] = {}

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Use the cache in this block. Other threads and later readers still list the folders."""
        token = _version_cache.set(self._versions)
        try:
            yield
        finally:
            _version_cache.reset(token)


class StoredTable:
    """A versioned Parquet table at ``path``.

    With ``combine``, appended rows are deltas that are merged on read: the function reduces any mix
    of existing rows and deltas to one row per key, for example by summing or by keeping the latest.
    An update then writes only its deltas.

    With ``merge_every``, compaction is tiered: that many appends are compacted into one version,
    then that many compacted versions, and so on. A table written to for months has few active
    versions, yet each row is rewritten only a few times.

    With ``part``, each version is partitioned by that integer expression, such as a day or week.
    Readers can then scan only the partitions they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: CombineFunction | None = None,
        merge_every: int | None = None,
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._combine = combine or (lambda df: df)
        self._merge_every = merge_every
        self._part = part
        self._finished: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(map(self._is_finished, self._versions()))

    def holds(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return self._of_batch(batch) is not None

    def last_batch(self) -> str | None:
        """Return the name of the latest committed batch, if any."""
        batch_versions = (version for version in self._versions() if version.batch)
        return next(
            (version.batch for version in filter(self._is_finished, batch_versions)),
            None,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the DataFrame."""
        versions = self._current()
        return (
            self._combine(self._scan(versions))
            if len(versions) > 1
            else self._scan(versions)
        )

    def changes(self, partitions: Container[int] | None = None) -> DataFrame:
        """Return the rows without applying ``combine``, so callers can filter by key first.

        Passing ``partitions`` prunes all other partitions. This only reduces I/O and is not a
        substitute for a filter.
        """
        return self._scan(self._current(), partitions)

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows written by the given batch."""
        version = self._of_batch(batch)
        if version is None:
            raise SourceError(f"{self.path} holds no batch {batch}")
        return self._scan([version])

    def create(self, df: DataFrame, if_absent: bool = False) -> None:
        """Create the table. If it exists, raise an error, or do nothing with ``if_absent``."""
        if not self.exists():
            self._write(df, _FULL)
        elif not if_absent:
            raise TableExistsError(f"a table is already stored at {self.path}")

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite all rows unless the batch is already committed. ``df`` may read this table."""
        if batch is None or not self.holds(batch):
            self._write(df, _FULL, batch)

    def replace_where(self, condition: str, df: DataFrame) -> None:
        """Replace the rows matching a SQL condition with ``df``. The condition must not be null."""
        self._write(df, _REVISED, None, condition)

    def add(self, df: DataFrame, batch: str) -> None:
        """Append rows, or apply deltas with ``combine``, unless the batch is already committed."""
        if not self.holds(batch):
            self._write(self._combine(df), _ADDED, batch)
        while to_compact := self._due_for_merging():
            self._write(
                self._combine(self._scan(to_compact)),
                _MERGED,
                str(to_compact[-1].first),
            )

    def obsolete_folders(self) -> list[str]:
        """Return superseded version folders, which can be deleted once no running query uses them.

        The latest batch's folder is always excluded because restart recovery depends on it.
        """
        retained = self._needed()
        if not retained:
            return []
        older = (
            version
            for version in self._versions()
            if version.number < retained[0].number
        )
        return [version.path for version in older if version not in retained]

    def _needed(self) -> list[_Version]:
        """Return the active versions and the latest batch's version, newest first."""
        last_batch = self.last_batch()
        last_batch_versions = [self._of_batch(last_batch)] if last_batch else []
        return sorted({*self._current(), *last_batch_versions}, reverse=True)

    def _versions(self) -> list[_Version]:
        """Return the cached versions, or else all versions, committed or not; newest first."""
        if cached := _version_cache.get({}).get(self.path):
            return cached
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, folders.children(self.spark, self.path)
        )
        versions = (_Version.parse(self.path, match) for match in matches if match)
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _is_finished(self, version: _Version) -> bool:
        if version.path in self._finished or folders.exists(
            self.spark, f"{version.path}/_SUCCESS"
        ):
            self._finished.add(version.path)
            return True
        return False

    def _current(self) -> list[_Version]:
        """Return the committed versions that have not been superseded, newest first."""
        active = []
        for version in self._versions():
            if (not active or version.number < active[-1].first) and self._is_finished(
                version
            ):
                active.append(version)
        return active

    def _of_batch(self, batch: str) -> _Version | None:
        attempts = (version for version in self._versions() if version.batch == batch)
        return next(filter(self._is_finished, attempts), None)

    def _due_for_merging(self) -> list[_Version]:
        def get_tier(version: _Version) -> int:
            return int(math.log(version.number - version.first + 1, self._merge_every))

        latest = self._current()[: self._merge_every] if self._merge_every else []
        is_tier_full = len(latest) == self._merge_every and get_tier(
            latest[-1]
        ) <= get_tier(latest[0])
        return latest if is_tier_full else []

    def _scan(
        self, versions: list[_Version], partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read the given versions using the schema of the newest one."""
        if not versions:
            raise SourceError(f"no table is stored at {self.path}")
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema_json := folders.read_text(
            self.spark, f"{versions[0].path}/{_COLUMNS_FILE}"
        ):
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))

        scans, paths, is_current = [], [], lit(True)
        for version in versions:
            paths += self._paths(version, partitions)
            if version.path.endswith(f"/{version.number:06d}-{_REVISED}"):
                scans.append(reader.parquet(*paths).filter(is_current))
                condition = folders.read_text(
                    self.spark, f"{version.path}/{_CONDITION_FILE}"
                )
                paths = []
                is_current = is_current & ~expr(condition)
        return reduce(DataFrame.union, scans, reader.parquet(*paths).filter(is_current))

    def _paths(self, version: _Version, partitions: Container[int] | None) -> list[str]:
        if partitions is None:
            return [version.path]

        def should_read(name: str) -> bool:
            match = _PARTITION_NAME_PATTERN.fullmatch(name)
            return (
                int(match[1]) in partitions
                if match
                else not name.startswith(("_", "."))
            )

        names = filter(should_read, folders.children(self.spark, version.path))
        return [f"{version.path}/{name}" for name in names]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        suffix: str | None = None,
        condition: str | None = None,
    ) -> None:
        number = max((version.number for version in self._versions()), default=0) + 1
        name = f"{number:06d}-{kind}" + ("" if suffix is None else f"-{suffix}")
        if not (match := _VERSION_NAME_PATTERN.fullmatch(name)):
            raise ValueError(
                f"a batch name has only letters, digits, '_', '.' and '-': {suffix!r}"
            )
        if (cache := _version_cache.get(None)) is not None:
            retained = self._needed()
            cache[self.path] = [_Version.parse(self.path, match), *retained]
            self._finished = {version.path for version in retained}
        path = f"{self.path}/{name}"
        # Saving the schema lets readers skip schema inference and preserves it for empty writes.
        folders.write_text(self.spark, f"{path}/{_COLUMNS_FILE}", df.schema.json())
        if condition is not None:
            folders.write_text(self.spark, f"{path}/{_CONDITION_FILE}", condition)
        writer = df.write
        if self._part is not None:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rebalanced = df.withColumn("part", self._part).hint("rebalance", "part")
            writer = rebalanced.write.partitionBy("part")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, mode="append")


def open_streaming_table(
    spark: SparkSession,
    path: str,
    combine: CombineFunction | None = None,
    part: Column | None = None,
) -> StoredTable:
    """Open a table with compaction enabled, for long-running jobs that append small batches."""
    return StoredTable(spark, path, combine, merge_every=16, part=part)


def get_partition_values(df: DataFrame, part: Column) -> set[int]:
    """Collect the distinct values of a partition expression, such as days, weeks or buckets."""
    return {value for (value,) in df.select(part).distinct().collect()}
