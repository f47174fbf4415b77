"""Enrolment outcome models: final grade prediction and early-term failure risk."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    regr_slope,
    sign,
    when,
)

from termlens.functions.codes import EXCELLENT, FAIL, GRADES
from termlens.functions.numbers import zero_if_null
from termlens.models.training import held_out, linear_score, report_metrics, train
from termlens.operators.joins import skew_aware_join
from termlens.operators.logs import enrolment_grades
from termlens.schema import COUNTER_COLUMNS, ENROLMENT_KEY, YEAR_WEEK_RANGE
from termlens.sources.workspace import materialize

EARLY_WEEK = 13

_MIDDLE_GRADE = (FAIL + EXCELLENT) / 2
_REG_PARAM = 0.003
# Number of pseudo-observations used to smooth a course's mean grade toward the middle grade.
_PRIOR_CLASSMATES = 3

_ACTIVITY_FEATURES = [*COUNTER_COLUMNS, "pace", "active_share", "trend"]
# Feature name -> (column, code). Each is the fraction of an enrolment's rows with that code.
_INDICATOR_FEATURES = {
    "fee_paying": ("name_osno", "2"),
    "study_mode_2": ("name_formopril", "2"),
    "study_mode_3": ("name_formopril", "3"),
    "master": ("leveled", "2"),
}
_ENROLMENT_FEATURES = [*_ACTIVITY_FEATURES, "year", *_INDICATOR_FEATURES]
_GRADE_FEATURES = [
    *_ENROLMENT_FEATURES,
    *(
        f"{prefix}_{feature}"
        for prefix in ("class", "student")
        for feature in _ACTIVITY_FEATURES
    ),
    "class_grade",
]


def grade_inputs(logs: DataFrame) -> DataFrame:
    """Return one row per enrolment with its ``grade`` and the grade model's features.

    Each activity feature is also averaged per course and per student. To avoid target leakage,
    ``class_grade`` excludes held-out grades and the enrolment's own grade.
    """

    def activity_means(prefix: str) -> list[Column]:
        return [
            avg(feature).alias(f"{prefix}_{feature}") for feature in _ACTIVITY_FEATURES
        ]

    enrolments = materialize(_build_enrolment_features(logs, YEAR_WEEK_RANGE[1]))
    centred_grade = when(~held_out(), col("grade") - _MIDDLE_GRADE)
    class_stats = enrolments.groupBy("courseid").agg(
        *activity_means("class"),
        F.sum(centred_grade).alias("class_sum"),
        F.count(centred_grade).alias("class_count"),
    )
    student_stats = enrolments.groupBy("userid").agg(*activity_means("student"))
    peer_count = col("class_count") - centred_grade.isNotNull().cast("int")
    class_grade = (zero_if_null("class_sum") - zero_if_null(centred_grade)) / (
        peer_count + _PRIOR_CLASSMATES
    )
    with_class_stats = skew_aware_join(enrolments, class_stats, ["courseid"])
    return (
        skew_aware_join(
            with_class_stats.withColumn("class_grade", class_grade),
            student_stats,
            ["userid"],
        )
        .select(*ENROLMENT_KEY, "grade", *_GRADE_FEATURES)
        .fillna(0.0, _GRADE_FEATURES)
    )


def predicted_grades(inputs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict grades from ``grade_inputs``, defaulting to the middle grade if ``model`` is None."""
    score = linear_score(model) if model else lit(_MIDDLE_GRADE)
    nearest_grade = F.round(least(greatest(score, lit(FAIL)), lit(EXCELLENT)))
    return inputs.select(
        *ENROLMENT_KEY,
        held_out().alias("held_out"),
        col("grade").alias("actual_grade"),
        nearest_grade.cast("int").alias("predicted_grade"),
    )


def predict_final_grade(logs: DataFrame, folder: str) -> DataFrame:
    """Train a linear final-grade model, save it under ``folder`` and score every enrolment."""
    inputs = materialize(grade_inputs(logs))
    estimator = LinearRegression(solver="normal", regParam=_REG_PARAM)
    model = train(inputs, _GRADE_FEATURES, col("grade"), estimator, folder)
    predictions = predicted_grades(inputs, model)

    def mean_absolute_error(prediction: Column | int) -> Column:
        return avg(F.abs(col("actual_grade") - prediction))

    metrics = predictions.filter("held_out").agg(
        F.count("actual_grade").alias("examples"),
        mean_absolute_error(col("predicted_grade")).alias("mean_absolute_error"),
        least(*map(mean_absolute_error, GRADES)).alias("best_constant_error"),
    )
    report_metrics(metrics, folder)
    return predictions


def risk_inputs(logs: DataFrame, last_week: int = EARLY_WEEK) -> DataFrame:
    """Return one row per enrolment with its ``grade`` and its features as of ``last_week``."""
    return _build_enrolment_features(logs, last_week).fillna(0.0, _ENROLMENT_FEATURES)


def failure_risks(inputs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Score failure risk from ``risk_inputs``, using a uniform grade prior if ``model`` is None."""
    risk = 1 / (1 + exp(-linear_score(model))) if model else lit(1 / len(GRADES))
    return inputs.select(
        *ENROLMENT_KEY,
        held_out().alias("held_out"),
        (col("grade") == FAIL).alias("failed"),
        risk.alias("risk"),
    )


def failure_early_warning(
    logs: DataFrame, folder: str, last_week: int = EARLY_WEEK
) -> DataFrame:
    """Train a logistic failure-risk model, save it under ``folder`` and score every enrolment."""
    inputs = materialize(risk_inputs(logs, last_week))
    estimator = LogisticRegression(family="binomial", regParam=_REG_PARAM)
    model = train(inputs, _ENROLMENT_FEATURES, col("grade") == FAIL, estimator, folder)
    risks = failure_risks(inputs, model)
    report_metrics(compute_roc_auc(risks.filter("held_out")), folder)
    return risks


def _build_enrolment_features(logs: DataFrame, last_week: int) -> DataFrame:
    """Aggregate each enrolment's activity and attribute features up to ``last_week``.

    Features are null if the enrolment has no rows in that range. Using means rather than totals
    makes them robust to missing and duplicate rows.
    """
    week = col("num_week")
    in_week_range = week.between(YEAR_WEEK_RANGE[0], last_week)

    def when_in_range(value: Column) -> Column:
        return when(in_week_range, value.cast("double"))

    counts = {
        counter: when_in_range(when(col(counter) >= 0, col(counter)))
        for counter in COUNTER_COLUMNS
    }
    log_activity = log1p(counts["s_all"])
    features = {counter: log1p(avg(count)) for counter, count in counts.items()} | {
        "pace": avg(log_activity),
        "active_share": avg(sign(counts["s_all"])),
        "trend": regr_slope(log_activity, week),
        "year": avg(when_in_range(col("kurs"))),
    }
    for name, (column, code) in _INDICATOR_FEATURES.items():
        features[name] = avg(when_in_range(col(column) == code))
    return enrolment_grades(
        logs, *(value.alias(name) for name, value in features.items())
    )


def compute_roc_auc(risks: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of ``risk`` over the rows with a known outcome."""
    risks = risks.filter(isnotnull("failed"))
    labelled = risks.withColumn("label", col("failed").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
    has_both_classes = bool_or("failed") & ~bool_and("failed")
    return risks.agg(
        F.count("*").alias("examples"),
        count_if("failed").alias("failures"),
        when(has_both_classes, auc).alias("area_under_roc"),
    )
