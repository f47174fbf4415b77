"""Test helpers for building small tables and comparing results against DuckDB."""

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from termlens import schema
from termlens.sources.stored import StoredTable

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a portal table's schema; omitted columns default to null."""
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(schema.TABLE_SCHEMAS[table_name])
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schema.TABLE_SCHEMAS[table_name]
    )


def make_df_from_tuples(
    spark: SparkSession, table_name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples of values for the space-separated ``columns``."""
    return make_df(
        spark,
        table_name,
        (dict(zip(columns.split(), row, strict=True)) for row in rows),
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every portal table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schema.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_csv_records(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build rows for a CSV record table, prepending a header to each file's records."""
    return [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, records in files.items()
        for record_no, text in enumerate(["any,header", *records], start=1)
    ]


def write_csv_folder(csv_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write CSV files to ``csv_dir``, prepending a header to each file's records."""
    csv_dir.mkdir(exist_ok=True)
    for name, records in files.items():
        (csv_dir / name).write_bytes("\n".join(["any,header", *records, ""]).encode())
    return str(csv_dir)


def format_csv_field(value: object) -> str:
    if value is None:
        return ""
    text = str(value)
    needs_quotes = text == "" or any(char in text for char in '",\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def make_log_record(**fields: object) -> str:
    """Build a CSV log record from ``fields`` without escaping them; omitted fields are null."""
    return ",".join(str(fields.get(name, "")) for name in schema.LOG_COLUMNS)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def rows_of(table: DataFrame) -> list[tuple]:
    return [tuple(row) for row in table.collect()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_rows(result_df: DataFrame, *expected: tuple) -> None:
    assert_same_rows(rows_of(result_df), expected)


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``statement``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        assert_same_rows(rows_of(result_df), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_during_write(number: int) -> Iterator[None]:
    """Simulate a crash in the ``number``-th table write, leaving files but no _SUCCESS marker."""
    original_write = StoredTable._write
    write_counter = itertools.count(1)

    def failing_write(table: StoredTable, *args) -> None:
        original_write(table, *args)
        if next(write_counter) == number:
            max(Path(table.path).glob("*/_SUCCESS")).unlink()
            raise SimulatedCrash

    with mock.patch.object(StoredTable, "_write", failing_write):
        yield


def list_paths_recursively(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*"))


@contextmanager
def stored_rows_read() -> Iterator[Counter]:
    """Count rows per stored table in the input files of all scans planned within the block."""
    original_scan = StoredTable._scan
    input_files = set()
    row_counts = Counter()

    def tracking_scan(table: StoredTable, *args) -> DataFrame:
        df = original_scan(table, *args)
        input_files.update(
            (Path(table.path).name, urlparse(file).path) for file in df.inputFiles()
        )
        return df

    with mock.patch.object(StoredTable, "_scan", tracking_scan):
        yield row_counts
    for table_name, file in input_files:
        row_counts[table_name] += pq.read_metadata(file).num_rows
