"""Spark configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Joins rely on adaptive query execution to handle skewed course, student or file keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting, when every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming and iterative jobs reuse more generated code than the default 100 entries can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "termlens") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONFIG``; the caller sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
