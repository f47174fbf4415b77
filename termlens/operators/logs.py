"""Weekly log preparation: department keys, numeric means, enrolments and their grades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from termlens.functions.codes import parse_grade
from termlens.functions.text import parse_decimal, parse_integer
from termlens.operators.rows import filter_not_null
from termlens.schema import ENROLMENT_KEY, LOG_KEY, MEAN_COLUMNS, YEAR_WEEK_RANGE


def with_depart_id(logs: DataFrame) -> DataFrame:
    """Add or overwrite ``depart_id``: the department code as an integer, or null if unparseable."""
    return logs.withColumn("depart_id", parse_integer(col("depart")))


def _department_key(logs: DataFrame) -> Column:
    """Return the department join key: ``depart_id`` if present, else parsed from ``depart``."""
    return (
        col("depart_id")
        if "depart_id" in logs.columns
        else parse_integer(col("depart"))
    )


def with_department(
    logs: DataFrame, departments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to ``departments`` on the department code, adding ``id`` and ``department_name``.

    There is no broadcast hint, so Spark broadcasts the lookup table based on its size.
    """
    return logs.join(departments, _department_key(logs) == col("id"), how)


def with_department_key(logs: DataFrame) -> DataFrame:
    """Add the department ``id``, known or not, so that rows can be aggregated before the lookup."""
    return logs.withColumn("id", _department_key(logs))


def filter_known_departments(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Keep rows whose ``id`` exists in ``departments``."""
    return df.join(departments, "id", "left_semi")


def numeric_mean(logs: DataFrame, mean_col: str) -> Column:
    """Return a precomputed weekly mean as a number, parsing it if the column is still a string."""
    is_string = logs.schema[mean_col].dataType == StringType()
    return parse_decimal(col(mean_col)) if is_string else col(mean_col)


def with_numeric_means(logs: DataFrame) -> DataFrame:
    """Convert the five weekly means to numbers; unparseable strings become null."""
    return logs.withColumns(
        {mean_col: numeric_mean(logs, mean_col) for mean_col in MEAN_COLUMNS}
    )


def filter_valid_enrolments(logs: DataFrame) -> DataFrame:
    """Keep rows with a non-null course and student."""
    return filter_not_null(logs, *ENROLMENT_KEY)


def filter_valid_weeks(logs: DataFrame) -> DataFrame:
    """Keep rows with a non-null enrolment key and a valid calendar week number."""
    return filter_valid_enrolments(logs).filter(
        col("num_week").between(*YEAR_WEEK_RANGE)
    )


def deduplicate_weekly_rows(logs: DataFrame, *counters: str) -> DataFrame:
    """Deduplicate to one row per course, student and week, keeping the maximum of each counter."""
    return logs.groupBy(LOG_KEY).agg(
        *(F.max(counter).alias(counter) for counter in counters)
    )


def final_grade() -> Column:
    """Aggregate an enrolment's ``grade`` as the maximum, since a retake supersedes a failure."""
    return F.max(parse_grade()).alias("grade")


def enrolment_grades(logs: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per enrolment with its ``grade`` (null if ungraded) and any ``aggregates``."""
    return (
        filter_valid_enrolments(logs)
        .groupBy(ENROLMENT_KEY)
        .agg(final_grade(), *aggregates)
    )
