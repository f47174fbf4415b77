"""Reports that compare student cohorts across the university."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    try_divide,
    weekofyear,
    when,
)

from termlens.functions.codes import GRADES, is_grade
from termlens.functions.text import parse_date
from termlens.operators.joins import skew_aware_join
from termlens.operators.logs import enrolment_grades
from termlens.operators.rows import filter_not_null
from termlens.reports.term import FUNDING_COUNTERS
from termlens.schema import ENROLMENT_KEY, LOG_KEY, YEAR_WEEK_RANGE

COHORT_COLUMNS = ["name_osno", "name_formopril", "leveled", "kurs"]


def compute_activity_totals(logs: DataFrame) -> DataFrame:
    """Count students and events by funding, mode of study, level and year, with all subtotals.

    ``rolled_up`` is the grouping ID: 8, 4, 2 and 1 flag those columns, in order, as aggregated over.
    """
    # The cube expands its input 16 times, so pre-aggregate the weekly rows per student.
    student_totals = logs.groupBy(*COHORT_COLUMNS, "userid").agg(
        count("*").alias("rows"),
        F.sum("s_all").alias("events"),
        count("s_all").alias("values"),
    )
    cohort_totals = student_totals.cube(*COHORT_COLUMNS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("row_count"),
        count_distinct("userid").alias("student_count"),
        F.sum("events").alias("total_events"),
        try_divide(F.sum("events"), F.sum("values")).alias("avg_events"),
    )
    return cohort_totals.select(
        "rolled_up",
        *COHORT_COLUMNS,
        "row_count",
        "student_count",
        "total_events",
        "avg_events",
    )


def weekly_activity_by_grade(logs: DataFrame) -> DataFrame:
    """Compute mean events per week, pivoted by the enrolment's final grade."""
    grades = enrolment_grades(logs.filter(is_grade()))
    weekly_activity = filter_not_null(logs, *LOG_KEY).select(*LOG_KEY, "s_all")
    means = (
        avg(when(col("grade") == grade, col("s_all"))).alias(f"avg_events_{grade}")
        for grade in GRADES
    )
    return (
        skew_aware_join(weekly_activity, grades, ENROLMENT_KEY)
        .groupBy("num_week")
        .agg(*means)
    )


def compute_pre_exam_activity(logs: DataFrame) -> DataFrame:
    """Compute mean activity by funding code and weeks remaining until the assessment date."""
    # A term has few distinct assessment dates, so pre-aggregate by date before parsing them.
    totals_by_date = (
        logs.filter(col("num_week").between(*YEAR_WEEK_RANGE) & isnotnull("date_vatt"))
        .groupBy("date_vatt", "num_week", "name_osno")
        .agg(
            count("*").alias("rows"),
            *(F.sum(counter).alias(f"sum_{counter}") for counter in FUNDING_COUNTERS),
            *(count(counter).alias(f"count_{counter}") for counter in FUNDING_COUNTERS),
        )
    )
    weeks_before = weekofyear(parse_date(col("date_vatt"))) - col("num_week")
    means = (
        try_divide(F.sum(f"sum_{counter}"), F.sum(f"count_{counter}")).alias(
            f"avg_{counter}"
        )
        for counter in FUNDING_COUNTERS
    )
    # Drop unparseable dates by their null count: a date filter would be pushed down to every row.
    dated_row_count = F.sum(when(isnotnull("weeks_before"), col("rows")))
    return (
        totals_by_date.withColumn("weeks_before", weeks_before)
        .groupBy("weeks_before", "name_osno")
        .agg(dated_row_count.alias("row_count"), *means)
        .filter(isnotnull("row_count"))
    )
