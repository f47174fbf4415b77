"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results kept there outlive any executor. The folder's housekeeping is the cluster's.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from termlens.errors import TermlensError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not shared_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
            raise TermlensError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="termlens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/termlens-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates the lineage and gives the optimizer size statistics for choosing join strategies.
    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = make_unique_path(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint.

    This is faster than ``materialize`` but provides no measured size statistics.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
