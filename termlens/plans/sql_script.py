"""Run an analyst's SQL script against the log and department tables and the enriched view."""

import re
from collections.abc import Iterator
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from termlens.errors import ScriptError
from termlens.plans.views import register_views
from termlens.sources import folders

SCRIPTS = Path(__file__).parent / "scripts"

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:\s|;|{_COMMENT_PATTERN})*+((?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])*+)",
    re.DOTALL,
)


def split_statements(sql_text: str) -> Iterator[tuple[int, str]]:
    """Yield (starting line number, statement) pairs, ignoring semicolons in quotes and comments."""
    for match in _STATEMENT_PATTERN.finditer(sql_text):
        if match[1]:
            yield sql_text.count("\n", 0, match.start(1)) + 1, match[1].strip()


def run_sql_file(
    spark: SparkSession,
    data_dir: str,
    script_path: str | Path,
    output_dir: str | None = None,
) -> Iterator[DataFrame]:
    """Run the file's Spark SQL statements in order, yielding each result set.

    Each result is fully evaluated before the next statement starts, so the run fails on the first
    error, whether it comes from the SQL or from the data.

    With ``output_dir``, each result is saved in full as plain Parquet under a path such as
    ``run-000002/statement-000001``. A new run supersedes earlier runs without deleting them.
    Without ``output_dir``, nothing is written and results are recomputed when used.
    """
    statements = list(
        split_statements(Path(script_path).read_text(encoding="utf-8-sig"))
    )
    register_views(spark, data_dir)
    run_dir = output_dir and folders.get_next_numbered_path(spark, output_dir, "run")
    if run_dir:
        folders.write_text(spark, f"{run_dir}/_STARTED", "")
    for statement_no, (line_no, statement) in enumerate(statements, start=1):
        try:
            result = spark.sql(statement)
            if result.columns:
                result = _materialize_result(
                    result, run_dir and f"{run_dir}/statement-{statement_no:06d}"
                )
        except (PySparkException, Py4JJavaError) as error:
            raise ScriptError(
                f"{script_path}, statement {statement_no}, line {line_no}: {error}"
            ) from error
        if result.columns:
            yield result


def read_saved_results(spark: SparkSession, output_dir: str) -> dict[int, DataFrame]:
    """Read the committed results of the latest run in ``output_dir``, keyed by statement number."""
    return {
        int(path.rpartition("-")[2]): spark.read.parquet(path)
        for run_dir in folders.list_numbered_folders(spark, output_dir, "run")[:1]
        for path in reversed(folders.list_numbered_folders(spark, run_dir, "statement"))
        if folders.exists(spark, f"{path}/_SUCCESS")
    }


def _materialize_result(result: DataFrame, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        result.write.format("noop").save(mode="append")
        return result
    result.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(output_dir)
    return result.sparkSession.read.schema(result.schema).parquet(output_dir)
