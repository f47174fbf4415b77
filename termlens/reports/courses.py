"""Course-level reports and student overlap between courses."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    lit,
    rank,
    sequence,
    try_divide,
    when,
)

from termlens.functions.codes import FAIL, GRADES, funding_label
from termlens.functions.week_sets import has_week, has_week_after, collect_week_set
from termlens.operators.components import connected_components
from termlens.operators.logs import filter_valid_weeks, enrolment_grades
from termlens.operators.overlap import overlapping_pairs, build_similarity_edges
from termlens.operators.rows import filter_not_null
from termlens.reports.term import FUNDING_COUNTERS, build_funding_mean_exprs
from termlens.schema import ENROLMENT_KEY


def summarize_grades(logs: DataFrame) -> DataFrame:
    """Compute mean grade, median grade and failure rate per course, counting each enrolment once."""
    grade = col("grade")
    graded_count = count("grade")

    # With only four grades, cumulative counts give the median without collecting a course's values.
    def grade_at(index: Column) -> Column:
        return coalesce(
            *(when(count_if(grade <= value) > index, value) for value in GRADES)
        )

    median = (
        grade_at(floor((graded_count - 1) / 2)) + grade_at(floor(graded_count / 2))
    ) / 2
    return (
        enrolment_grades(logs)
        .groupBy("courseid")
        .agg(
            count("*").alias("students"),
            graded_count.alias("graded"),
            avg(grade).alias("avg_grade"),
            median.alias("median_grade"),
            try_divide(count_if(grade == FAIL), graded_count).alias("fail_share"),
        )
    )


def peak_week_by_funding(logs: DataFrame) -> DataFrame:
    """Compute mean activity per funding code in each course's peak week."""
    weekly_stats = (
        filter_not_null(logs, "courseid", "num_week")
        .groupBy("courseid", "num_week", "name_osno")
        .agg(F.sum("s_all").alias("events"), *build_funding_mean_exprs())
    )
    # Each course is pre-aggregated to one row per week and code; both windows share one shuffle.
    course_window = Window.partitionBy("courseid")
    week_events = F.sum("events").over(
        course_window.orderBy("num_week").rangeBetween(0, 0)
    )
    rank_window = course_window.orderBy(desc_nulls_last("week_events"), "num_week")
    return (
        weekly_stats.withColumn("week_events", week_events)
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") == 1)
        .select(
            "courseid",
            "name_osno",
            funding_label().alias("funding"),
            col("num_week").alias("week_number"),
            *(f"avg_{counter}" for counter in FUNDING_COUNTERS),
        )
    )


def compute_weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention per course. A student is retained if active that week or later."""
    enrolments = (
        filter_valid_weeks(logs)
        .groupBy(ENROLMENT_KEY)
        .agg(
            collect_week_set(col("s_all") > 0).alias("active_weeks"),
            F.min("num_week").alias("first_week"),
            F.max("num_week").alias("last_week"),
        )
    )
    # Explode each enrolment from week 1, since it counts as retained before it starts. Week 1
    # then holds the total enrolment count, and every week of the course has a row.
    week = col("num_week")
    active_weeks = col("active_weeks")
    weekly_counts = (
        enrolments.withColumn("num_week", explode(sequence(lit(1), "last_week")))
        .groupBy("courseid", "num_week")
        .agg(
            count("*").alias("enrolled"),
            F.min("first_week").alias("first_week"),
            count_if(has_week(active_weeks, week)).alias("active"),
            count_if(has_week_after(active_weeks, week - 1)).alias("retained"),
        )
    )
    course_window = Window.partitionBy("courseid")
    return (
        weekly_counts.withColumns(
            {
                "enrolled": F.max("enrolled").over(course_window),
                "first_week": F.min("first_week").over(course_window),
            }
        )
        .filter(week >= col("first_week"))
        .select("courseid", "num_week", "enrolled", "active", "retained")
        .withColumn("retention", col("retained") / col("enrolled"))
    )


def compute_course_overlaps(logs: DataFrame) -> DataFrame:
    """Compute the shared student count and overlap ratio for each pair of overlapping courses."""
    pairs = overlapping_pairs(logs, item="courseid", member="userid")
    return pairs.toDF("course_a", "course_b", "shared_students", "overlap")


def find_programme_groups(
    logs: DataFrame, min_overlap: float | Fraction = 0.3
) -> DataFrame:
    """Infer programmes as connected components of courses with student overlap >= ``min_overlap``."""
    edges = build_similarity_edges(
        logs, "courseid", "userid", threshold=Fraction(str(min_overlap))
    )
    courses = filter_not_null(logs, "courseid").select("courseid").distinct()
    components = connected_components(courses, "courseid", edges)
    return components.toDF("courseid", "programme_id", "programme_size")
