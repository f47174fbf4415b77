"""Estimate the effects of each activity type and each course on grades."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    explode,
    greatest,
    lit,
    log1p,
    map_from_arrays,
)

from termlens.errors import ConvergenceError
from termlens.functions.codes import is_grade
from termlens.functions.numbers import sum_or_zero
from termlens.operators.joins import skew_aware_join
from termlens.operators.logs import enrolment_grades
from termlens.operators.rows import filter_not_null
from termlens.schema import COUNTER_COLUMNS
from termlens.sources.workspace import materialize


def activity_regression(logs: DataFrame) -> DataFrame:
    """Fit the grade to each counter's ``ln(1 + total)`` by least squares, one row per coefficient.

    A single pass aggregates the graded enrolments into means and covariances. Solving the five
    normal equations from those is exact even when counters are collinear or constant.
    """
    features = (
        log1p(sum_or_zero(greatest(counter, lit(0)))).alias(counter)
        for counter in COUNTER_COLUMNS
    )
    columns = [*COUNTER_COLUMNS, "grade"]
    count, means, covariances = (
        filter_not_null(enrolment_grades(logs, *features), "grade")
        .agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(
                *(
                    covar_pop(counter, other)
                    for counter in COUNTER_COLUMNS
                    for other in columns
                )
            ),
        )
        .first()
    )
    coefficients = [0.0] * len(columns)
    if count:
        equations = np.reshape(covariances, (len(COUNTER_COLUMNS), len(columns)))
        slopes = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]
        coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
    terms = map_from_arrays(lit(["intercept", *COUNTER_COLUMNS]), lit(coefficients))
    return logs.sparkSession.range(min(count, 1), numPartitions=1).select(
        explode(terms).alias("term", "coefficient"),
        lit(count).cast("bigint").alias("observations"),
    )


def adjusted_course_grades(
    logs: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
) -> DataFrame:
    """Compute each course's mean grade, both raw and adjusted for student effects.

    A grade is modelled as the global mean plus a student effect and a course effect. The effects
    minimise the squared error with an L2 ``penalty`` (ridge regression). ``adjusted_grade``, the
    global mean plus the course effect, is within ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    grades = enrolment_grades(logs.filter(is_grade()))
    students = grades.groupBy("userid").agg(
        (1 / (F.count("*") + penalty)).alias("weight"),
        F.sum("grade").alias("grade_sum"),
    )
    enrolments = materialize(skew_aware_join(grades, students, ["userid"]))
    mean = enrolments.agg(avg("grade")).first()[0] or 0.0

    # Given the course effects, a student's optimal effect is ``weight`` times the sum of their
    # grade residuals. Substituting this leaves one linear equation per course.
    weight = col("weight")
    student_effect = (col("grade_sum") + penalty * mean) * weight - mean
    equations = enrolments.groupBy("courseid").agg(
        F.count("*").alias("graded"),
        avg("grade").alias("avg_grade"),
        F.sum(col("grade") - mean - student_effect).alias("residual"),
        (F.sum(1 - weight) + penalty).alias("diagonal"),
        ((F.sum(weight) + 1) * penalty).alias("margin"),
    )
    course_effects = _solve_course_effects(
        equations, enrolments, penalty, tolerance, max_iterations
    )
    adjusted = (col("effect") + mean).alias("adjusted_grade")
    return course_effects.select("courseid", "graded", "avg_grade", adjusted)


def _solve_course_effects(
    equations: DataFrame,
    enrolments: DataFrame,
    penalty: float,
    tolerance: float,
    iterations: int,
) -> DataFrame:
    """Add ``effect``, solved by preconditioned conjugate gradients with one row per course.

    Uses the variant of Chronopoulos and Gear (1989), which needs one pass and one global reduction
    per iteration. Each equation is diagonally dominant by ``margin``, so the maximum
    ``abs(residual) / margin`` is a guaranteed bound on the error of every effect.
    """
    effect, residual, preconditioned, matvec = map(
        col, ("effect", "residual", "trial", "response")
    )
    error_bound = F.max(F.abs(residual) / col("margin"))
    aggregates = (
        error_bound,
        F.sum(residual * preconditioned),
        F.sum(matvec * preconditioned),
    )
    zero = lit(0.0)
    state = equations.withColumns(
        {"effect": zero, "direction": zero, "direction_response": zero}
    )
    prev_rho = alpha = None
    for _ in range(iterations):
        preconditioned_state = state.withColumn("trial", residual / col("diagonal"))
        state = materialize(
            _with_matrix_vector_product(preconditioned_state, enrolments, penalty)
        )
        error, rho, curvature = state.agg(*aggregates).first()
        if error is None or error <= tolerance:
            return state

        beta = rho / prev_rho if alpha else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if alpha else 0.0))
        prev_rho = rho
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_response")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_response": direction_matvec,
                "effect": effect + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
    raise ConvergenceError(
        f"the course effects were still moving after {iterations} iterations"
    )


def _with_matrix_vector_product(
    courses: DataFrame, enrolments: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and the ``trial`` vector."""
    by_student = (
        skew_aware_join(enrolments, courses.select("courseid", "trial"), ["courseid"])
        .groupBy("userid")
        .agg(F.sum(col("weight") * col("trial")).alias("absorbed"))
    )
    by_course = (
        skew_aware_join(enrolments, by_student, ["userid"])
        .groupBy("courseid")
        .agg(F.sum("absorbed").alias("absorbed"))
    )
    matvec = (col("graded") + penalty) * col("trial") - col("absorbed")
    return (
        courses.join(by_course, "courseid")
        .withColumn("response", matvec)
        .drop("absorbed")
    )
