"""Readers for the portal's tables in a data directory.

The table name ``user_logs`` resolves to the Parquet file or folder ``user_logs.parquet``, falling
back to the stored table ``user_logs`` that a load job has written to the same directory.
"""

from pyspark.sql import DataFrame, SparkSession

from termlens import schema
from termlens.errors import SourceError
from termlens.sources import folders
from termlens.sources.stored import StoredTable


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's plain Parquet path within the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared columns. Plain Parquet is read without schema validation."""
    path = get_table_path(data_dir, name)
    if folders.exists(spark, path):
        return spark.read.schema(schema.TABLE_SCHEMAS[name]).parquet(path)
    return require_table(spark, data_dir, name)


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly log table."""
    return read_table(spark, data_dir, "user_logs")


def read_logs_and_departments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the weekly log and departments tables."""
    return read_logs(spark, data_dir), read_table(spark, data_dir, "departments")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw portal events, as delivered."""
    return read_table(spark, data_dir, "portal_events")


def require_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but fail if a declared column is missing instead of reading nulls."""
    path = get_table_path(data_dir, name)
    if folders.exists(spark, path):
        return require_columns(spark.read.parquet(path), name)
    stored_table = StoredTable(spark, f"{data_dir}/{name}")
    if not stored_table.exists():
        raise SourceError(f"{data_dir} has no table {name}")
    return require_columns(stored_table.read(), name)


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name``, failing if any are missing from ``df``.

    A precomputed ``depart_id`` column is also kept, so reports need not parse the codes again.
    """
    required = schema.TABLE_SCHEMAS[name].fieldNames()
    present = {column.lower() for column in df.columns}
    if missing := [column for column in required if column not in present]:
        raise SourceError(f"table {name} lacks the columns {', '.join(missing)}")
    return df.select(*required, *present & {"depart_id"})


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 * 1024**3
) -> DataFrame:
    """Stream a table's existing and new Parquet files, up to ``batch_bytes`` per micro-batch."""
    if not folders.exists(spark, get_table_path(data_dir, name)):
        raise SourceError(
            f"{data_dir} has no table {name} to follow. A feed is a folder {name}.parquet to which "
            "files are only added; a loaded table is none, because later jobs replace its rows"
        )
    reader = spark.readStream.schema(schema.TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark permanently ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # File streams require a directory or glob. The braces form a glob, so a single file works too.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))
