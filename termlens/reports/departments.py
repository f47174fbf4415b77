"""Department-level reports. Departments are keyed by id, so those sharing a name stay separate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    covar_pop,
    isnotnull,
    stddev_pop,
    try_divide,
    when,
)

from termlens.functions.codes import EXCELLENT, FAIL, parse_grade
from termlens.functions.numbers import sum_or_zero, has_multiple_values
from termlens.operators.components import connected_components
from termlens.operators.joins import skew_aware_join
from termlens.operators.logs import (
    filter_valid_enrolments,
    final_grade,
    filter_known_departments,
    with_department_key,
)
from termlens.operators.overlap import overlapping_pairs
from termlens.operators.ranking import top_n_per_group
from termlens.operators.rows import all_not_null, filter_not_null
from termlens.schema import COUNTER_COLUMNS, ENROLMENT_KEY, YEAR_WEEK_RANGE

MIN_CORRELATION_OBSERVATIONS = 3


def build_scorecard(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Summarize courses, students, events and grades per department; missing counts become zero."""

    def count_students_with_grade(grade: int) -> Column:
        return count_distinct(when(col("grade") == grade, col("userid")))

    count_exprs = {
        "course_count": count_distinct("courseid"),
        "student_count": count_distinct("userid"),
        "total_events": F.sum("events"),
        "excellent_students": count_students_with_grade(EXCELLENT),
        "failing_students": count_students_with_grade(FAIL),
    }
    # Spark expands each row once per distinct count, so pre-aggregate across weeks.
    metrics = (
        with_department_key(logs)
        .groupBy("id", *ENROLMENT_KEY, parse_grade().alias("grade"))
        .agg(F.sum("s_all").alias("events"))
        .groupBy("id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            avg(when(all_not_null(*ENROLMENT_KEY), col("grade"))).alias("avg_grade"),
        )
    )
    return departments.join(metrics, "id", "left").fillna(0, list(count_exprs))


def get_top_students(
    logs: DataFrame, departments: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` students by total events in each department."""
    totals = (
        with_department_key(filter_not_null(logs, "userid", "s_all"))
        .groupBy("id", "userid")
        .agg(F.sum("s_all").alias("total_logs"))
    )
    top_students = top_n_per_group(totals, ["id"], "total_logs", "userid", count).join(
        departments, "id"
    )
    return top_students.select("id", "department_name", "place", "userid", "total_logs")


def compute_weekly_trend(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute weekly activity, week-over-week change and a running total per department."""
    active_count = count_distinct(when(col("s_all") > 0, col("userid")))
    weekly_activity = (
        with_department_key(logs.filter(col("num_week").between(*YEAR_WEEK_RANGE)))
        .groupBy("id", "num_week")
        .agg(
            sum_or_zero("s_all").alias("events"), active_count.alias("active_students")
        )
    )
    window = Window.partitionBy("id").orderBy("num_week")
    return filter_known_departments(weekly_activity, departments).withColumns(
        {
            "events_change": col("events")
            - F.sum("events").over(window.rangeBetween(-1, -1)),
            "events_so_far": F.sum("events").over(window),
        }
    )


def compute_activity_grade_correlation(
    logs: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of enrolment totals and grades per department and counter.

    The result is null if there are too few graded enrolments or either variable is constant.
    """

    def build_correlation_expr(counter: str) -> Column:
        has_enough_rows = F.count("*") >= MIN_CORRELATION_OBSERVATIONS
        # Spark's corr raises on a constant column, even inside a condition that excludes it.
        stddev_product = stddev_pop(counter) * stddev_pop("grade")
        corr = try_divide(covar_pop(counter, "grade"), stddev_product)
        return when(
            has_enough_rows
            & has_multiple_values(counter)
            & has_multiple_values("grade"),
            corr,
        ).alias(counter)

    correlations = (
        with_department_key(filter_valid_enrolments(logs))
        .groupBy("id", *ENROLMENT_KEY)
        .agg(
            final_grade(),
            *(sum_or_zero(counter).alias(counter) for counter in COUNTER_COLUMNS),
        )
        .filter(isnotnull("grade"))
        .groupBy("id")
        .agg(
            F.count("*").alias("observations"),
            *map(build_correlation_expr, COUNTER_COLUMNS),
        )
    )
    return (
        filter_known_departments(correlations, departments)
        .unpivot(["id", "observations"], COUNTER_COLUMNS, "counter", "correlation")
        .select("id", "counter", "observations", "correlation")
    )


def _get_department_course_pairs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    pairs = (
        with_department_key(filter_not_null(logs, "courseid"))
        .select("id", "courseid")
        .distinct()
    )
    return filter_known_departments(pairs, departments)


def find_coteaching_pairs(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Find department pairs that share courses, with the shared course count and overlap ratio."""
    pairs = overlapping_pairs(
        _get_department_course_pairs(logs, departments), item="id", member="courseid"
    )
    return (
        pairs.toDF("id_a", "id_b", "shared_courses", "overlap")
        .join(departments.toDF("id_a", "name_a"), "id_a")
        .join(departments.toDF("id_b", "name_b"), "id_b")
        .select("id_a", "id_b", "name_a", "name_b", "shared_courses", "overlap")
    )


def find_coteaching_groups(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Find the connected components of departments linked by shared courses."""
    department_courses = _get_department_course_pairs(logs, departments)
    # Linking a course's departments to one hub gives the same components as linking all pairs.
    hubs = department_courses.groupBy("courseid").agg(F.min("id").alias("lead"))
    edges = skew_aware_join(department_courses, hubs, ["courseid"]).select("id", "lead")
    return connected_components(departments, "id", edges)
