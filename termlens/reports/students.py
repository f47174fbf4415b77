"""Student-level reports: academic standing, activity rank, outliers and inactivity streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    when,
)

from termlens.functions.codes import EXCELLENT, FAIL
from termlens.functions.numbers import sum_or_zero
from termlens.functions.week_sets import (
    has_week_after,
    consecutive_week_ranges,
    collect_week_set,
    exclude_weeks,
)
from termlens.operators.distribution import exact_quantiles, histogram
from termlens.operators.joins import skew_aware_join
from termlens.operators.logs import (
    filter_valid_weeks,
    filter_valid_enrolments,
    final_grade,
    deduplicate_weekly_rows,
)
from termlens.operators.rows import filter_not_null
from termlens.schema import ENROLMENT_KEY, LOG_KEY


def summarize_semester(logs: DataFrame) -> DataFrame:
    """Summarize each student's course load, activity, mean grade and academic standing."""
    student_logs = filter_not_null(logs, "userid")
    grade = when(isnotnull("courseid"), col("grade"))
    min_grade = F.min(grade)
    standing = (
        when(min_grade.isNull(), "ungraded")
        .when(min_grade == FAIL, "failing")
        .when(min_grade == EXCELLENT, "excellent")
        .otherwise("passing")
    )
    summary = (
        student_logs.groupBy(ENROLMENT_KEY)
        .agg(final_grade(), F.sum("s_all").alias("events"))
        .groupBy("userid")
        .agg(
            count("courseid").alias("courses"),
            sum_or_zero("events").alias("total_events"),
            avg(grade).alias("avg_grade"),
            standing.alias("standing"),
        )
    )
    active_week = when(col("s_all") > 0, col("num_week"))
    week_counts = student_logs.groupBy("userid").agg(
        count_distinct(active_week).alias("active_weeks")
    )
    return summary.join(week_counts, "userid").select(
        "userid", "courses", "total_events", "active_weeks", "avg_grade", "standing"
    )


def activity_rank(logs: DataFrame) -> DataFrame:
    """Compute each student's exact rank and percentile by total events within each course.

    Ranks are computed per distinct total and joined back, so no task sorts a whole course.
    """
    totals = (
        filter_valid_enrolments(logs)
        .groupBy(ENROLMENT_KEY)
        .agg(sum_or_zero("s_all").alias("total_events"))
    )
    ranks = histogram(totals, ["courseid"], "total_events").select(
        "courseid",
        "total_events",
        (col("group_size") - col("at_most") + 1).alias("activity_rank"),
        (col("at_most") / col("group_size")).alias("percentile"),
    )
    ranked = skew_aware_join(totals, ranks, ["courseid", "total_events"])
    return ranked.select(*ENROLMENT_KEY, "total_events", "activity_rank", "percentile")


def activity_outliers(
    logs: DataFrame, min_students: int = 10, reach: float = 3.0
) -> DataFrame:
    """Find student activity above Q3 + ``reach`` * IQR for the course and week.

    Such spikes suggest scripts or shared accounts. Groups under ``min_students`` are excluded.
    """
    weekly_logs = deduplicate_weekly_rows(
        filter_not_null(logs, *LOG_KEY, "s_all"), "s_all"
    )
    group_keys = ["courseid", "num_week"]
    quartiles = exact_quantiles(
        weekly_logs, group_keys, "s_all", {"q1": 0.25, "q3": 0.75}
    )
    upper_bound = col("q3") + reach * (col("q3") - col("q1"))
    return (
        skew_aware_join(
            weekly_logs, quartiles.filter(col("group_size") >= min_students), group_keys
        )
        .filter(col("s_all") > upper_bound)
        .select(*LOG_KEY, "s_all", "q1", "q3")
    )


def find_inactivity_streaks(logs: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find streaks of at least ``min_weeks`` inactive weeks per enrolment and flag later activity.

    A week is inactive if its maximum ``s_all`` is 0. A week with no value is unknown and ends a streak.
    """
    active_weeks = collect_week_set(col("s_all") > 0)
    zero_weeks = collect_week_set(col("s_all") == 0)
    return (
        filter_valid_weeks(logs)
        .groupBy(ENROLMENT_KEY)
        .agg(
            active_weeks.alias("active"),
            exclude_weeks(zero_weeks, active_weeks).alias("silent"),
        )
        .filter(bit_count("silent") >= max(min_weeks, 1))
        .select(
            *ENROLMENT_KEY, "active", inline(consecutive_week_ranges(col("silent")))
        )
        .filter(col("weeks") >= min_weeks)
        .withColumn("came_back", has_week_after(col("active"), col("last_week")))
        .drop("active")
    )
