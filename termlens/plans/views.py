"""Expose a data directory's tables and views to Spark SQL in any session, without a metastore."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, posexplode

from termlens.operators.logs import with_depart_id, with_numeric_means
from termlens.reports.term import ENRICHED_VIEW
from termlens.sources.stored import StoredTable
from termlens.sources.tables import require_table

STANDARD_VIEWS = {ENRICHED_VIEW: """
        SELECT userid, courseid, department_name
        FROM user_logs LEFT JOIN departments ON depart_id = id
    """}


def publish(logs: DataFrame, departments: DataFrame, data_dir: str) -> None:
    """Write both tables and the standard views to ``data_dir``, replacing existing ones."""
    spark = logs.sparkSession
    StoredTable(spark, f"{data_dir}/user_logs").replace(logs)
    StoredTable(spark, f"{data_dir}/departments").replace(departments)
    publish_views(spark, data_dir)


def publish_views(
    spark: SparkSession, data_dir: str, views: Mapping[str, str] = STANDARD_VIEWS
) -> None:
    """Replace the stored view definitions with ``views``, a mapping of name to SQL.

    A view may reference those before it. All are registered in this session first, so an invalid
    definition is never stored.
    """
    _register_temp_views(spark, data_dir, views)
    entries = lit([list(view) for view in views.items()]).cast("array<array<string>>")
    definitions = spark.range(1, numPartitions=1).select(
        posexplode(entries).alias("position", "view")
    )
    _get_view_definitions_table(spark, data_dir).replace(
        definitions.selectExpr("position", "view[0] AS name", "view[1] AS statement")
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Offer ``user_logs``, ``departments``, ``enriched_user_logs`` and any published views by name.

    They show the tables as these stand at the call; call again to follow a later reload. The log
    has its ``depart_id``, and its weekly means are numbers, so they can be averaged.
    """
    definitions_table = _get_view_definitions_table(spark, data_dir)
    views = (
        sorted(definitions_table.read().collect()) if definitions_table.exists() else []
    )
    _register_temp_views(spark, data_dir, {view.name: view.statement for view in views})


def enriched_view_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched view's rows, distinct students and distinct courses per department name."""
    register_views(spark, data_dir)
    by_department = spark.table(ENRICHED_VIEW).groupBy("department_name")
    return by_department.agg(
        count("*").alias("row_count"),
        count_distinct("userid").alias("student_count"),
        count_distinct("courseid").alias("course_count"),
    )


def _get_view_definitions_table(spark: SparkSession, data_dir: str) -> StoredTable:
    return StoredTable(spark, f"{data_dir}/views")


def _register_temp_views(
    spark: SparkSession, data_dir: str, views: Mapping[str, str]
) -> None:
    logs = with_numeric_means(
        with_depart_id(require_table(spark, data_dir, "user_logs"))
    )
    logs.createOrReplaceTempView("user_logs")
    require_table(spark, data_dir, "departments").createOrReplaceTempView("departments")
    for name, statement in {**STANDARD_VIEWS, **views}.items():
        spark.sql(statement).createOrReplaceTempView(name)
