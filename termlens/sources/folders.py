"""Helpers for any Hadoop-compatible file system. None of them overwrite or delete data."""

import re

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the paths as one string to avoid an expensive JVM call per entry.
    entries = file_system.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return [line.rpartition("/")[2] for line in listing.splitlines()]


def list_numbered_folders(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Return the paths of subfolders named like ``<kind>-000001``, newest first."""
    names = filter(re.compile(rf"{kind}-\d+").fullmatch, children(spark, path))
    return [
        f"{path}/{name}"
        for name in sorted(names, key=_parse_folder_number, reverse=True)
    ]


def get_next_numbered_path(spark: SparkSession, path: str, kind: str) -> str:
    """Return the path of the next subfolder in the ``<kind>-<number>`` sequence."""
    return f"{path}/{kind}-{max(map(_parse_folder_number, list_numbered_folders(spark, path, kind)), default=0) + 1:06d}"


def _parse_folder_number(name: str) -> int:
    return int(name.rpartition("-")[2])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
