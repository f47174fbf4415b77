"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termlens.sources.tables import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, one per row: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings, one vector per row: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one turn per row: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(get_table_path(data_dir, "conversations"))
